"""Reference SQL (DuckDB dialect) for the warehouse's named results.

Each ``*_SQL`` constant states one result in plain SQL over the input tables,
registered as views under their own names. The test suite runs them in
DuckDB and compares with the Spark jobs, so the two are independent
implementations of the same definitions.
"""

from __future__ import annotations

from genowatch.functions.mutations import AMINO_ACIDS, DEFAULT_INCLUDED
from genowatch.operators.quality import ANNOTATION_IMPACTS, ANNOTATIONS

TAB = "chr(9)"
NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _run(member: str) -> str:
    return f"split_part(regexp_replace({member}, '^.*/', ''), '.', 1)"


def _nz(e: str, extra: str = "") -> str:
    return f"(CASE WHEN {e} IN ('', '.', 'NA'{extra}) THEN NULL ELSE {e} END)"


def _int(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '[+-]?[0-9]+') THEN TRY_CAST({e} AS INTEGER) END)"


def _dbl(e: str) -> str:
    return f"(CASE WHEN regexp_full_match({e}, '{NUMBER_RE}') THEN TRY_CAST({e} AS DOUBLE) END)"


def _trunc_int(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({e} AS DOUBLE)) AS INTEGER) END)")


def _date(e: str) -> str:
    return (f"(CASE WHEN regexp_full_match({e}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({e}, '%Y-%m-%d') AS DATE) END)")


def _info_get(k: str) -> str:
    return (f"(CASE WHEN NOT repeated THEN list_transform(list_filter(items, lambda x: split_part(x, '=', 1) = '{k}'), "
            f"lambda x: CASE WHEN instr(x, '=') > 0 THEN substr(x, instr(x, '=') + 1) END)[1] END)")


def _info_has(k: str) -> str:
    return f"(CASE WHEN NOT repeated THEN list_contains(keys, '{k}') END)"


def _aa(ch: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in AMINO_ACIDS.items())
    return f"(CASE {ch} {cases} ELSE {ch} END)"


def _hgvs(s: str) -> str:
    return (f"('p.' || {_aa(f'substr({s}, 1, 1)')} || "
            f"(CASE WHEN length({s}) > 2 THEN substr({s}, 2, length({s}) - 2) ELSE '' END) || "
            f"{_aa(f'substr({s}, length({s}), 1)')})")


def _lit_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# --- shared CTE fragments -------------------------------------------------------

DELIVERED_VCF = f"""
vcf_files AS (
  SELECT archive, member, split_part(archive, '_', 1) AS snapshot, {_run('member')} AS ena_run,
         size_bytes, readable
  FROM archive_members WHERE suffix(member, '.annot.vcf.gz')),
vcf_stats AS (
  SELECT snapshot, member,
         count(*) FILTER (WHERE NOT starts_with(line, '#')) AS n_records,
         count(*) FILTER (WHERE NOT starts_with(line, '#') AND (
             len(string_split(line, {TAB})) < 8
             OR NOT coalesce(regexp_full_match(string_split(line, {TAB})[2], '[0-9]*[1-9][0-9]*'), false)
             OR coalesce(len(list_distinct(list_transform(list_filter(string_split(string_split(line, {TAB})[8], ';'), lambda x: x <> ''),
                                                          lambda x: split_part(x, '=', 1))))
                         < len(list_filter(string_split(string_split(line, {TAB})[8], ';'), lambda x: x <> '')), false))) AS n_bad
  FROM vcf_lines GROUP BY snapshot, member),
vcf_verdict AS (
  SELECT f.ena_run, f.snapshot, f.member, f.archive,
         CASE WHEN NOT f.readable THEN 'corrupt file'
              WHEN coalesce(s.n_bad, 0) > 0 THEN 'corrupt file'
              WHEN coalesce(s.n_records, 0) = 0 THEN 'empty file'
              ELSE 'ok' END AS integrity
  FROM vcf_files f LEFT JOIN vcf_stats s USING (snapshot, member)),
vcf_intact AS (
  SELECT ena_run, snapshot, member FROM (
    SELECT *, row_number() OVER (PARTITION BY ena_run ORDER BY snapshot, archive, member) AS rn
    FROM vcf_verdict) WHERE rn = 1 AND integrity = 'ok')"""

SCANNED = f"""
records AS (
  SELECT snapshot, member, {_run('member')} AS ena_run, line_no, string_split(line, {TAB}) AS f
  FROM vcf_lines WHERE NOT starts_with(line, '#')),
scanned AS (
  SELECT snapshot, member, ena_run, line_no, {_nz('f[1]')} AS chrom, {_int(_nz('f[2]'))} AS pos,
         {_nz('f[4]')} AS ref, {_nz('f[5]')} AS alt, {_trunc_int(_nz('f[6]', ", 'None'"))} AS qual,
         {_nz('f[7]')} AS filter, {_nz('f[8]')} AS info
  FROM records),
info_items AS (
  SELECT *, list_filter(string_split(info, ';'), lambda x: x <> '') AS items,
         list_transform(list_filter(string_split(info, ';'), lambda x: x <> ''),
                        lambda x: split_part(x, '=', 1)) AS keys
  FROM scanned),
parsed AS (
  SELECT snapshot, member, ena_run, line_no, chrom, pos, ref, alt, qual, filter,
         {_int(_info_get('DP'))} AS dp, {_dbl(_info_get('AF'))} AS af, {_int(_info_get('SB'))} AS sb,
         {_int(f"string_split({_info_get('DP4')}, ',')[1]")} AS count_ref_forward_base,
         {_int(f"string_split({_info_get('DP4')}, ',')[2]")} AS count_ref_reverse_base,
         {_int(f"string_split({_info_get('DP4')}, ',')[3]")} AS count_alt_forward_base,
         {_int(f"string_split({_info_get('DP4')}, ',')[4]")} AS count_alt_reverse_base,
         {_int(_info_get('HRUN'))} AS hrun,
         CASE WHEN repeated OR NOT {_info_has('INDEL')} THEN NULL
              WHEN {_info_get('INDEL')} IS NULL OR {_info_get('INDEL')} = '' THEN true
              WHEN {_dbl(_info_get('INDEL'))} = 0 THEN false
              WHEN {_info_has('INDEL')} THEN true END AS indel,
         {_info_get('LOF')} AS lof, {_info_get('NMD')} AS nmd, {_int(_info_get('MAJOR'))} AS major,
         {_info_get('ANN')} AS ann
  FROM (SELECT *, coalesce(len(list_distinct(keys)) < len(keys), false) AS repeated FROM info_items))"""

ANN_FIELDS = ["annotation", "annotation_impact", "gene_name", "gene_id", "feature_type", "feature_id",
              "transcript_biotype", "rank_", "hgvs_c", "hgvs_p", "cdna_pos__cdna_length",
              "cds_pos__cds_length", "aa_pos__aa_length", "distance", "errors_warnings_info"]


def _entries(source: str) -> str:
    fields = ", ".join(f"nullif(string_split(entry, '|')[{i + 2}], '') AS {n}"
                       for i, n in enumerate(ANN_FIELDS))
    return f"""
entries AS (
  SELECT *, string_split(ann, ',')[ann_num] AS entry FROM (
    SELECT *, unnest(range(1, len(string_split(ann, ',')) + 1)) AS ann_num
    FROM {source} WHERE ann IS NOT NULL AND ann <> '')),
ann_rows AS (SELECT * EXCLUDE (entry), {fields} FROM entries)"""


VCF_ALL_COLS = ("ena_run, chrom, pos, ref, alt, qual, filter, dp, af, sb, count_ref_forward_base, "
                "count_ref_reverse_base, count_alt_forward_base, count_alt_reverse_base, hrun, indel, "
                "lof, nmd, major, CAST(ann_num AS INTEGER) AS ann_num, annotation, annotation_impact, "
                "gene_name, gene_id, feature_type, feature_id, transcript_biotype, rank_, hgvs_c, hgvs_p, "
                "cdna_pos__cdna_length, cds_pos__cds_length, aa_pos__aa_length, "
                + _int("distance") + " AS distance, errors_warnings_info")

VCF_CHAIN = (DELIVERED_VCF + "," + SCANNED + """,
loaded AS (SELECT p.* FROM parsed p JOIN vcf_intact i USING (snapshot, member)),""" + _entries("loaded") + f""",
vcf_all AS (
  SELECT {VCF_ALL_COLS}, line_no FROM ann_rows
  WHERE coalesce(annotation NOT IN ('upstream_gene_variant', 'downstream_gene_variant'), true)),
vcf AS (
  SELECT * EXCLUDE (rn, line_no) FROM (
    SELECT *, row_number() OVER (PARTITION BY ena_run, pos, ref, alt ORDER BY ann_num, line_no) AS rn
    FROM vcf_all WHERE af >= 0.1) WHERE rn = 1)""")

META = f"""
meta AS (
  SELECT run_accession AS ena_run, {_date('collection_date')} AS collection_date,
         split_part(country, ':', 1) AS clean_country,
         CASE WHEN host IN ('homan', 'homo sapiens', 'Homo sapiens', 'Homo Sapiens', 'homosapiens',
                            'Human', 'sapiens') THEN 'Homo sapiens' ELSE host END AS clean_host,
         accession, sample_accession, experiment_accession, study_accession, description, country,
         {_date('first_created')} AS first_created, {_date('first_public')} AS first_public, host,
         host_sex, TRY_CAST(host_tax_id AS INTEGER) AS host_tax_id, host_body_site, bio_material,
         culture_collection, instrument_model, instrument_platform, library_layout, library_name,
         library_selection, library_source, library_strategy, sequencing_method, isolate, strain,
         CASE WHEN base_count <> '' THEN TRY_CAST(base_count AS DOUBLE) END AS base_count,
         collected_by, broker_name, center_name, sample_capture_status, fastq_ftp,
         collection_date_submitted, checklist,
         CASE WHEN length(collection_date_submitted) = 10 THEN {_date('collection_date')} END
           AS clean_collection_date
  FROM (SELECT *, count(*) OVER (PARTITION BY run_accession) AS _n FROM run_metadata)
  WHERE _n = 1 OR checklist IS NOT NULL),
meta_weeks AS (
  SELECT *, CAST(week(clean_collection_date) AS INTEGER) AS date_isoweek,
         CAST(isoyear(clean_collection_date) AS INTEGER) AS date_isoyear FROM meta)"""


def _eligible(name: str, after: str | None = None, before: str | None = None) -> str:
    cond = ""
    if after:
        cond += f" AND m.clean_collection_date > DATE '{after}'"
    if before:
        cond += f" AND m.clean_collection_date < {before}"
    return f"""
{name} AS (
  SELECT m.ena_run, coalesce(a.country_name, m.clean_country) AS country,
         m.clean_collection_date AS collection_date
  FROM meta m LEFT JOIN country_aliases a ON a.alias = m.clean_country
  WHERE m.clean_host = 'Homo sapiens' AND m.clean_collection_date IS NOT NULL
    AND m.clean_country IS NOT NULL{cond})"""


DEFS = """
defs AS (
  SELECT who_label AS variant_id, pango, type_variant, amino_acid_change,
         CASE WHEN regexp_full_match(protein_codon_position, '[+-]?[0-9]+')
              THEN TRY_CAST(protein_codon_position AS INTEGER) END AS protein_codon_position,
         ref_protein, alt_protein, gene, effect, CAST(NULL AS VARCHAR) AS snpeff_original_mut,
         ref_pos_alt, ref, alt,
         CASE WHEN regexp_full_match(ref_pos_alt, '[A-Za-z]*[0-9]+[A-Za-z]*')
              THEN TRY_CAST(regexp_extract(ref_pos_alt, '[0-9]+') AS INTEGER) END AS pos,
         description
  FROM lineage_defs)"""

LINEAGE = DEFS + """,
conf AS (SELECT ena_run, pos, ref, alt FROM vcf
         WHERE coalesce(af > 0.5, false) OR coalesce(major = 1, false)),
req AS (SELECT variant_id, count(*) AS required_mutation FROM defs GROUP BY variant_id),
matches AS (
  SELECT c.ena_run, d.variant_id, count(*) AS n, r.required_mutation
  FROM conf c JOIN defs d ON c.pos = d.pos AND c.ref = d.ref AND c.alt = d.alt
  JOIN req r ON r.variant_id = d.variant_id
  GROUP BY c.ena_run, d.variant_id, r.required_mutation HAVING count(*) = r.required_mutation),
lineage_base AS (
  SELECT ena_run, variant_id, n, required_mutation FROM (
    SELECT *, row_number() OVER (PARTITION BY ena_run ORDER BY required_mutation DESC, variant_id) AS rn
    FROM matches) WHERE rn = 1),
lineage_other AS (
  SELECT DISTINCT ena_run, 'Other variant' AS variant_id, CAST(0 AS BIGINT) AS n,
         CAST(0 AS BIGINT) AS required_mutation
  FROM vcf WHERE ena_run NOT IN (SELECT ena_run FROM matches)),
lineage_not_analyzed AS (
  SELECT DISTINCT ena_run, 'Not analysed yet ' AS variant_id, CAST(0 AS BIGINT) AS n,
         CAST(0 AS BIGINT) AS required_mutation
  FROM meta WHERE ena_run IS NOT NULL AND ena_run NOT IN (SELECT ena_run FROM vcf)),
lineage AS (
  SELECT * FROM lineage_base UNION SELECT * FROM lineage_other UNION SELECT * FROM lineage_not_analyzed)"""

SHARE = _eligible("eligible_daily", after="2020-01-01") + """,
share_counts AS (
  SELECT e.collection_date, e.country, l.variant_id, count(*) AS n
  FROM eligible_daily e JOIN lineage l USING (ena_run) GROUP BY ALL),
daily AS (SELECT collection_date, country, count(*) AS n_all FROM eligible_daily GROUP BY ALL),
lineage_share AS (
  SELECT s.collection_date, s.country, s.variant_id, s.n, d.n_all,
         CAST(s.n AS DOUBLE) / d.n_all * 100 AS pct
  FROM share_counts s JOIN daily d USING (collection_date, country))"""

CASES = """
cc AS (SELECT DISTINCT country_code, population, year_week, indicator, weekly_count FROM case_counts
       WHERE country_code IS NOT NULL),
piv AS (
  SELECT country_code, population, year_week,
         CAST(sum(CASE WHEN indicator = 'cases' THEN weekly_count END) AS BIGINT) AS cases,
         CAST(sum(CASE WHEN indicator = 'deaths' THEN weekly_count END) AS BIGINT) AS deaths
  FROM cc GROUP BY ALL),
cases AS (
  SELECT c.iso_a3, c.iso_a2, c.country_name, c.country_name_local, p.population,
         TRY_CAST(split_part(p.year_week, '-', 1) AS INTEGER) AS date_year,
         TRY_CAST(split_part(p.year_week, '-', 2) AS INTEGER) AS date_week,
         p.cases AS ecdc_covid_country_weekly_cases, p.deaths AS ecdc_covid_country_weekly_deaths
  FROM countries c LEFT JOIN piv p ON c.iso_a3 = p.country_code)"""


def _weekly(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT country, CAST(isoyear(collection_date) AS INTEGER) AS date_year,
         CAST(week(collection_date) AS INTEGER) AS date_week,
         CAST(date_trunc('week', collection_date) AS DATE) AS date, count(*) AS weekly_sample
  FROM {source} GROUP BY ALL)"""


COVERAGE = f"""
cov_files AS (
  SELECT archive, member, split_part(archive, '_', 1) AS snapshot, {_run('member')} AS ena_run,
         size_bytes, readable
  FROM archive_members WHERE suffix(member, '.coverage.gz')),
cov_stats AS (
  SELECT snapshot, member, max(len(depth)) AS n, bool_or(list_count(depth) < len(depth)) AS has_null
  FROM coverage_files GROUP BY snapshot, member),
cov_verdict AS (
  SELECT f.ena_run, f.snapshot, f.member, f.archive,
         CASE WHEN NOT f.readable THEN 'corrupt file'
              WHEN f.size_bytes = 0 OR coalesce(s.n, 0) = 0 THEN 'empty file'
              WHEN s.n = 29903 AND NOT coalesce(s.has_null, false) THEN 'ok'
              ELSE 'corrupt file' END AS integrity
  FROM cov_files f LEFT JOIN cov_stats s USING (snapshot, member)),
cov_intact AS (
  SELECT ena_run, snapshot, member FROM (
    SELECT *, row_number() OVER (PARTITION BY ena_run ORDER BY snapshot, archive, member) AS rn
    FROM cov_verdict) WHERE rn = 1 AND integrity = 'ok'),
cov_cells AS (
  SELECT i.ena_run, generate_subscripts(c.depth, 1) AS pos, unnest(c.depth) AS coverage
  FROM coverage_files c JOIN (SELECT DISTINCT * FROM cov_intact) i USING (snapshot, member)),
cov AS (SELECT DISTINCT ena_run, CAST(pos AS INTEGER) AS pos, CAST(coverage AS INTEGER) AS coverage
        FROM cov_cells WHERE coverage < 100),
low_codons AS (
  SELECT DISTINCT ena_run, CAST(floor((pos - 21563) / 3) + 1 AS INTEGER) AS pos_aa
  FROM cov WHERE pos BETWEEN 21563 AND 25384 AND coverage <= 30)"""

INC = ("p.Asn501Tyr", "p.Asp614Gly")
EXC = ("p.Glu484Lys",)

SEARCH = _eligible("eligible_all") + f""",
aa AS (
  SELECT DISTINCT v.ena_run, v.hgvs_p, e.country, e.collection_date
  FROM vcf v JOIN eligible_all e USING (ena_run) WHERE v.gene_name = 'S' AND v.hgvs_p IS NOT NULL),
search_runs AS (
  SELECT ena_run FROM aa WHERE hgvs_p IN ({_lit_list(INC + EXC)}) GROUP BY ena_run
  HAVING count(DISTINCT CASE WHEN hgvs_p IN ({_lit_list(INC)}) THEN hgvs_p END) = {len(INC)}
     AND count(*) FILTER (WHERE hgvs_p IN ({_lit_list(EXC)})) = 0),
samples AS (SELECT DISTINCT ena_run, country, collection_date FROM aa
            WHERE ena_run IN (SELECT ena_run FROM search_runs)),
covered AS (SELECT * FROM samples WHERE ena_run NOT IN (
  SELECT ena_run FROM low_codons WHERE pos_aa IN (484, 501, 614))),
search_countries AS (SELECT country, count(*) AS count FROM covered GROUP BY country),""" + _eligible(
    "background_eligible", after="2019-04-24") + """,
background AS (SELECT collection_date, country, count(*) AS n_all FROM background_eligible GROUP BY ALL),
hits AS (SELECT collection_date, country, count(*) AS h FROM covered GROUP BY ALL),
timeline AS (
  SELECT b.collection_date, b.country, b.n_all - coalesce(h.h, 0) AS other_count,
         coalesce(h.h, 0) AS variant_count
  FROM background b LEFT JOIN hits h USING (collection_date, country))"""

PIECES = f"""
raw_pieces AS (
  SELECT search_id, 'included' AS list, unnest(string_split(coalesce(included, ''), ',')) AS p
  FROM mutation_searches
  UNION ALL
  SELECT search_id, 'excluded' AS list, unnest(string_split(coalesce(excluded, ''), ',')) AS p
  FROM mutation_searches),
pieces AS (
  SELECT DISTINCT search_id, list, trim(p) AS short_name, {_hgvs('trim(p)')} AS hgvs_p
  FROM raw_pieces WHERE trim(p) <> '')"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(f.strip("\n") for f in fragments) + "\n"


# --- results ----------------------------------------------------------------------

DEDUP_METADATA_SQL = """
SELECT * EXCLUDE (_n) FROM (SELECT *, count(*) OVER (PARTITION BY run_accession) AS _n FROM run_metadata)
WHERE _n = 1 OR checklist IS NOT NULL"""

REFRESH_RUN_METADATA_SQL = _with(META) + """
SELECT ena_run, collection_date, clean_country, clean_host, accession, sample_accession,
       experiment_accession, study_accession, description, country, first_created, first_public, host,
       host_sex, host_tax_id, host_body_site, bio_material, culture_collection, instrument_model,
       instrument_platform, library_layout, library_name, library_selection, library_source,
       library_strategy, sequencing_method, isolate, strain, base_count, collected_by, broker_name,
       center_name, sample_capture_status, fastq_ftp, collection_date_submitted, checklist,
       clean_collection_date, date_isoweek, date_isoyear FROM meta_weeks"""

ELIGIBLE_SAMPLES_SQL = _with(META, _eligible("e")) + "SELECT * FROM e"

HARMONIZE_COUNTRIES_SQL = _with(META) + """
SELECT n.clean_country, coalesce(a.country_name, n.clean_country) AS country_name, c.iso_a3
FROM (SELECT DISTINCT clean_country FROM meta WHERE clean_country IS NOT NULL) n
LEFT JOIN country_aliases a ON a.alias = n.clean_country
LEFT JOIN countries c ON c.country_name = coalesce(a.country_name, n.clean_country)"""

WITH_ISO_WEEK_SQL = _with(META) + """
SELECT collection_date, CAST(isoyear(collection_date) AS INTEGER) AS date_isoyear,
       CAST(week(collection_date) AS INTEGER) AS date_isoweek,
       CAST(date_trunc('week', collection_date) AS DATE) AS monday
FROM (SELECT DISTINCT clean_collection_date AS collection_date FROM meta
      WHERE clean_collection_date IS NOT NULL)"""

CHECK_CONSTRAINTS_SQL = _with(META) + f"""
SELECT ena_run, sample_accession, list_sort(list_filter([
  CASE WHEN ena_run IS NOT NULL AND count(*) OVER (PARTITION BY ena_run) > 1 THEN 'duplicate_run' END,
  CASE WHEN ena_run IS NULL THEN 'null_run' END,
  CASE WHEN NOT coalesce(instrument_platform IN ('ILLUMINA', 'OXFORD_NANOPORE', 'ION_TORRENT',
       'PACBIO_SMRT', 'BGISEQ', 'CAPILLARY', 'LS454', 'DNBSEQ'), false) THEN 'bad_platform' END,
  CASE WHEN NOT coalesce(library_layout IN ('PAIRED', 'SINGLE'), false) THEN 'bad_layout' END,
  CASE WHEN clean_collection_date IS NULL THEN 'no_valid_date' END], lambda x: x IS NOT NULL)) AS violations
FROM meta QUALIFY len(violations) > 0"""

COPY_TABLE_SQL = "SELECT * FROM run_metadata"

SCAN_CASE_COUNTS_SQL = """
SELECT country_code, population, year_week, indicator, weekly_count FROM case_counts
WHERE country_code IS NOT NULL"""

REFRESH_CASE_COUNTS_SQL = _with(CASES) + "SELECT * FROM cases"

NEW_CASES_SQL = _with(META, _eligible("ew", after="2020-03-15"), _weekly("weekly", "ew"), CASES) + """
SELECT w.country, w.date_year, w.date_week, w.weekly_sample, c.iso_a3, c.iso_a2, c.country_name_local,
       c.population, c.ecdc_covid_country_weekly_cases, c.ecdc_covid_country_weekly_deaths
FROM weekly w LEFT JOIN cases c
  ON c.country_name = w.country AND c.date_year = w.date_year AND c.date_week = w.date_week"""

SAMPLES_PER_MILLION_SQL = _with(META, _eligible("e"), CASES) + """,
cs AS (SELECT country, count(*) AS n_sample, log10(count(*)) AS log_n_sample FROM e GROUP BY country),
pop AS (SELECT DISTINCT country_name, population FROM cases WHERE population IS NOT NULL),
rel AS (SELECT cs.*, pop.population,
               round(CAST(cs.n_sample AS DOUBLE) / pop.population * 1e6, 3) AS relative_n_sample
        FROM cs LEFT JOIN pop ON pop.country_name = cs.country)
SELECT *, CASE WHEN relative_n_sample > 0 THEN log10(relative_n_sample) END AS relative_log_n_sample
FROM rel"""

SEQUENCED_PCT_SQL = _with(META, _eligible("ew", after="2020-03-15"), _weekly("weekly", "ew"), CASES) + """,
j AS (SELECT w.country, c.iso_a3, w.date_year, w.date_week, w.date, w.weekly_sample,
             c.ecdc_covid_country_weekly_cases AS cases
      FROM weekly w JOIN cases c
        ON c.country_name = w.country AND c.date_year = w.date_year AND c.date_week = w.date_week
      WHERE c.ecdc_covid_country_weekly_cases IS NOT NULL AND c.ecdc_covid_country_weekly_cases <> 0)
SELECT *, round(CAST(weekly_sample AS DOUBLE) / cases * 100, 2) AS pct FROM j
WHERE round(CAST(weekly_sample AS DOUBLE) / cases * 100, 2) >= 0"""

SCAN_ARCHIVES_SQL = f"""
SELECT split_part(archive, '_', 1) AS snapshot, {_run('member')} AS ena_run, member,
       size_bytes AS size, NOT readable AS error FROM archive_members"""

ROUTE_MEMBERS_SQL = f"""
SELECT split_part(archive, '_', 1) AS snapshot, {_run('member')} AS ena_run, member,
       CASE WHEN suffix(member, '.annot.vcf.gz') THEN 'vcf' ELSE 'coverage' END AS kind
FROM archive_members WHERE suffix(member, '.annot.vcf.gz') OR suffix(member, '.coverage.gz')"""

SCAN_VCF_SQL = _with(SCANNED.split("info_items AS")[0].rstrip().rstrip(",")) + """
SELECT snapshot, ena_run, line_no, chrom, pos, ref, alt, qual, filter, info FROM scanned"""

PARSE_CALLS_SQL = _with(SCANNED) + """
SELECT snapshot, line_no, ena_run, pos, ref, alt, qual, dp, af, sb, count_ref_forward_base,
       count_ref_reverse_base, count_alt_forward_base, count_alt_reverse_base, hrun, indel, lof, nmd,
       major, ann FROM parsed"""


def _pair(col: str, i: int) -> str:
    return _int(f"string_split({col}, '/')[{i}]")


EXPLODE_ANNOTATIONS_SQL = _with(SCANNED, _entries("parsed")) + f"""
SELECT snapshot, line_no, ena_run, pos, ref, alt, CAST(ann_num AS INTEGER) AS ann_num, annotation,
       annotation_impact, gene_name, gene_id, feature_type, feature_id, transcript_biotype, rank_,
       hgvs_c, hgvs_p,
       {_pair('cdna_pos__cdna_length', 1)} AS cdna_pos, {_pair('cdna_pos__cdna_length', 2)} AS cdna_length,
       {_pair('cds_pos__cds_length', 1)} AS cds_pos, {_pair('cds_pos__cds_length', 2)} AS cds_length,
       {_pair('aa_pos__aa_length', 1)} AS aa_pos, {_pair('aa_pos__aa_length', 2)} AS aa_length,
       {_int('distance')} AS distance, errors_warnings_info
FROM ann_rows"""

EXPLODE_LOF_SQL = _with(SCANNED) + """
SELECT * FROM (SELECT snapshot, line_no, ena_run, pos, ref, alt, unnest(string_split(lof, ',')) AS lof
               FROM parsed WHERE lof IS NOT NULL) WHERE lof <> ''"""

DETECT_PLATFORM_SQL = f"""
WITH flags AS (
  SELECT snapshot, member, bool_or(CASE WHEN line_no = 3 THEN contains(line, 'bam_to_vcf.py') END) AS nano
  FROM vcf_lines GROUP BY snapshot, member),
firsts AS (
  SELECT snapshot, member, string_split(line, {TAB})[8] AS info FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, member ORDER BY line_no) AS rn
    FROM vcf_lines WHERE NOT starts_with(line, '#')) WHERE rn = 1)
SELECT f.snapshot, {_run('f.member')} AS ena_run,
       CASE WHEN coalesce(f.nano, false) THEN
         CASE WHEN coalesce(contains(r.info, 'MAJOR'), false) THEN 'nanopore_new' ELSE 'nanopore' END
       ELSE 'default' END AS platform
FROM flags f LEFT JOIN firsts r USING (snapshot, member)"""

SCAN_COVERAGE_SQL = f"""
SELECT snapshot, {_run('member')} AS ena_run, CAST(generate_subscripts(depth, 1) AS INTEGER) AS pos,
       CAST(unnest(depth) AS INTEGER) AS coverage FROM coverage_files"""

VCF_INTEGRITY_SQL = _with(DELIVERED_VCF) + """
SELECT ena_run, snapshot, member, integrity,
       CAST(CASE integrity WHEN 'ok' THEN 0 WHEN 'empty file' THEN 1 ELSE 2 END AS INTEGER) AS code
FROM vcf_verdict"""

COVERAGE_INTEGRITY_SQL = _with(COVERAGE) + "SELECT ena_run, snapshot, member, integrity FROM cov_verdict"

RUN_FILES = f"""
run_files AS (
  SELECT archive, member, split_part(archive, '_', 1) AS snapshot, {_run('member')} AS ena_run,
         CASE WHEN suffix(member, '.annot.vcf.gz') THEN 'vcf' ELSE 'cov' END AS file_kind
  FROM archive_members WHERE suffix(member, '.annot.vcf.gz') OR suffix(member, '.coverage.gz')),
blocked AS (
  SELECT DISTINCT regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS ena_run FROM blocked_runs),
blocklist AS (SELECT ena_run FROM blocked WHERE ena_run <> '' AND NOT starts_with(ena_run, '#'))"""

NEW_RUNS_SQL = _with(RUN_FILES) + """
SELECT archive, member, ena_run, file_kind FROM run_files f
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.ena_run = f.ena_run AND l.file_kind = f.file_kind)"""

SPLIT_BY_BLOCKLIST_SQL = _with(RUN_FILES) + """
SELECT archive, member, ena_run,
       CASE WHEN ena_run IN (SELECT ena_run FROM blocklist) THEN 'wrong' ELSE 'good' END AS verdict
FROM run_files"""

INGEST_VCF_ARCHIVES_SQL = _with(RUN_FILES, DELIVERED_VCF) + """
SELECT ena_run, snapshot, integrity FROM vcf_verdict v
WHERE ena_run NOT IN (SELECT ena_run FROM blocklist)
  AND ena_run NOT IN (SELECT ena_run FROM load_ledger WHERE file_kind = 'vcf')"""

INGEST_COVERAGE_ARCHIVES_SQL = _with(RUN_FILES, COVERAGE) + """
SELECT ena_run, snapshot, integrity FROM cov_verdict v
WHERE ena_run NOT IN (SELECT ena_run FROM blocklist)
  AND ena_run NOT IN (SELECT ena_run FROM load_ledger WHERE file_kind = 'cov')"""

BUILD_VCF_ALL_SQL = _with(VCF_CHAIN) + "SELECT * EXCLUDE (line_no) FROM vcf_all"

FILTER_CALLS_SQL = _with(VCF_CHAIN) + "SELECT * FROM vcf"

CONFIDENT_CALLS_SQL = _with(VCF_CHAIN) + """
SELECT * FROM vcf WHERE coalesce(af > 0.5, false) OR coalesce(major = 1, false)"""

NORMALIZE_CALLS_SQL = _with(DELIVERED_VCF + "," + SCANNED) + """
SELECT row_number() OVER (ORDER BY ena_run, pos, ref, alt) - 1 AS key, ena_run, pos, ref, alt FROM (
  SELECT DISTINCT p.ena_run, p.pos, p.ref, p.alt FROM parsed p JOIN vcf_intact i USING (snapshot, member)
  WHERE p.pos IS NOT NULL AND p.ref IS NOT NULL AND p.alt IS NOT NULL)"""

SPARSE_COVERAGE_SQL = _with(COVERAGE) + "SELECT * FROM cov"

LOW_COVERAGE_CODONS_SQL = _with(COVERAGE) + "SELECT * FROM low_codons"

RUN_SUMMARY_SQL = _with(VCF_CHAIN, COVERAGE, META) + """
SELECT 'vcf' AS table_name, count(DISTINCT ena_run) AS count FROM vcf
UNION ALL SELECT 'cov', count(DISTINCT ena_run) FROM cov WHERE pos = 1
UNION ALL SELECT 'meta', count(DISTINCT ena_run) FROM meta"""

REFRESH_LINEAGE_DEFS_SQL = _with(DEFS) + "SELECT * FROM defs"

_LINEAGE_WITH = _with(VCF_CHAIN, META, LINEAGE)

LINEAGE_MATCHES_SQL = _LINEAGE_WITH + "SELECT * FROM matches"
LINEAGE_BASE_SQL = _LINEAGE_WITH + "SELECT * FROM lineage_base"
LINEAGE_OTHER_SQL = _LINEAGE_WITH + "SELECT * FROM lineage_other"
LINEAGE_NOT_ANALYZED_SQL = _LINEAGE_WITH + "SELECT * FROM lineage_not_analyzed"
LINEAGE_ASSIGNMENT_SQL = _LINEAGE_WITH + "SELECT * FROM lineage"
CLASSIFY_RUNS_SQL = LINEAGE_ASSIGNMENT_SQL
PREVIEW_SQL = _LINEAGE_WITH + "SELECT * FROM lineage ORDER BY ena_run LIMIT 6"

LINEAGE_SITES_SQL = _with(DEFS) + """
SELECT DISTINCT variant_id, protein_codon_position FROM defs
WHERE gene = 'S' AND protein_codon_position IS NOT NULL"""

LINEAGE_DESCRIPTIONS_SQL = _with(DEFS) + "SELECT DISTINCT variant_id, pango, description FROM defs"

COUNTRY_SAMPLES_SQL = _with(META, _eligible("e")) + """
SELECT country, count(*) AS n_sample, log10(count(*)) AS log_n_sample FROM e GROUP BY country"""

SAMPLES_DAILY_SQL = _with(META, _eligible("e", after="2020-01-01")) + """
SELECT collection_date, country, count(*) AS n_all FROM e GROUP BY ALL"""

_SHARE_WITH = _with(VCF_CHAIN, META, LINEAGE, SHARE)

LINEAGE_SHARE_SQL = _SHARE_WITH + "SELECT * FROM lineage_share"

OBSERVED_LINEAGES_SQL = _SHARE_WITH + """
SELECT DISTINCT variant_id FROM lineage_share WHERE variant_id NOT IN ('Other variant', 'Not analysed yet ')"""

SLICE_REPORT_SQL = _SHARE_WITH + """
SELECT * FROM lineage_share WHERE country IN (
  SELECT country_name FROM countries WHERE iso_a3 IN ('AUT', 'BEL', 'BGR', 'HRV', 'CYP', 'CZE', 'DNK',
    'EST', 'FIN', 'FRA', 'DEU', 'GRC', 'HUN', 'IRL', 'ITA', 'LVA', 'LTU', 'LUX', 'MLT', 'NLD', 'POL',
    'PRT', 'ROU', 'SVK', 'SVN', 'ESP', 'SWE', 'GBR'))"""

WEEKLY_SAMPLES_SQL = _with(META, _eligible("e", after="2020-03-15", before="current_date"),
                          _weekly("weekly", "e")) + "SELECT * FROM weekly"

CUMULATIVE_SAMPLES_SQL = _with(META, _eligible("e", after="2020-03-15", before="current_date"),
                              _weekly("weekly", "e")) + """
SELECT *, sum(weekly_sample) OVER (PARTITION BY country ORDER BY date
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_weekly_sample
FROM weekly"""

VARIANTS_WEEKLY_SQL = _with(VCF_CHAIN, META, LINEAGE, _eligible("ew", after="2020-03-15")) + """
SELECT e.country, CAST(isoyear(e.collection_date) AS INTEGER) AS date_year,
       CAST(week(e.collection_date) AS INTEGER) AS date_week, l.variant_id,
       count(*) AS weekly_variant_sample
FROM ew e JOIN lineage l USING (ena_run) GROUP BY ALL"""

TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS count FROM {t}"
    for t in ("vcf_lines", "archive_members", "coverage_files", "run_metadata", "case_counts",
              "lineage_defs", "countries", "country_aliases", "blocked_runs", "load_ledger",
              "operation_log", "mutation_searches"))

_SEARCH_WITH = _with(VCF_CHAIN, COVERAGE, META, SEARCH)

AA_MUTATIONS_SQL = _SEARCH_WITH + "SELECT * FROM aa"
CUSTOM_VARIANT_SAMPLES_SQL = _SEARCH_WITH + "SELECT * FROM samples"
CUSTOM_VARIANT_COVERED_SQL = _SEARCH_WITH + "SELECT * FROM covered"
CUSTOM_VARIANT_COUNTRIES_SQL = _SEARCH_WITH + "SELECT * FROM search_countries"
CUSTOM_VARIANT_TIMELINE_SQL = _SEARCH_WITH + "SELECT * FROM timeline"
TOP_COUNTRY_TIMELINE_SQL = _SEARCH_WITH + """
SELECT * FROM timeline WHERE country = (
  SELECT country FROM search_countries ORDER BY count DESC, country LIMIT 1)"""

LOOKUP_MUTATIONS_SQL = _with(VCF_CHAIN, PIECES) + """
SELECT p.search_id, p.list, p.short_name, p.hgvs_p,
       (SELECT count(*) FROM vcf v WHERE v.gene_name = 'S' AND v.hgvs_p = p.hgvs_p) AS n_calls
FROM pieces p"""

RUN_MUTATION_SEARCH_SQL = _with(VCF_CHAIN, COVERAGE, META, _eligible("eligible_all"), PIECES) + f""",
aa AS (
  SELECT DISTINCT v.ena_run, v.hgvs_p, e.country, e.collection_date
  FROM vcf v JOIN eligible_all e USING (ena_run) WHERE v.gene_name = 'S' AND v.hgvs_p IS NOT NULL),
defaults AS (SELECT unnest([{_lit_list(DEFAULT_INCLUDED)}]) AS hgvs_p),
req AS (
  SELECT search_id, list, hgvs_p FROM pieces
  UNION
  SELECT s.search_id, 'included', d.hgvs_p FROM mutation_searches s, defaults d
  WHERE s.search_id NOT IN (SELECT search_id FROM pieces WHERE list = 'included')),
n_inc AS (SELECT search_id, count(DISTINCT hgvs_p) AS n FROM req WHERE list = 'included' GROUP BY 1),
hits AS (
  SELECT r.search_id, a.ena_run FROM (SELECT DISTINCT ena_run, hgvs_p FROM aa) a
  JOIN req r USING (hgvs_p) JOIN n_inc USING (search_id)
  GROUP BY r.search_id, a.ena_run, n_inc.n
  HAVING count(DISTINCT CASE WHEN r.list = 'included' THEN r.hgvs_p END) = n_inc.n
     AND count(*) FILTER (WHERE r.list = 'excluded') = 0),
codons AS (SELECT DISTINCT search_id, TRY_CAST(regexp_extract(hgvs_p, '[0-9]+') AS INTEGER) AS pos_aa FROM req),
poor AS (
  SELECT DISTINCT h.search_id, h.ena_run FROM hits h
  JOIN mutation_searches s ON s.search_id = h.search_id AND s.only_high_coverage
  JOIN codons c ON c.search_id = h.search_id
  JOIN low_codons l ON l.ena_run = h.ena_run AND l.pos_aa = c.pos_aa),
kept AS (SELECT * FROM hits EXCEPT SELECT * FROM poor)
SELECT k.search_id, p.country, count(DISTINCT k.ena_run) AS count
FROM kept k JOIN (SELECT DISTINCT ena_run, country FROM aa) p USING (ena_run) GROUP BY ALL"""

NEW_FILE_COUNT_SQL = """
WITH ev AS (
  SELECT * FROM operation_log
  WHERE extra_info IS NOT NULL AND json_valid(extra_info) AND json_type(extra_info) = 'OBJECT'),
t AS (SELECT max(event_ts) AS t FROM ev WHERE stage = 1 AND exit_code = 0)
SELECT CASE WHEN (SELECT t FROM t) IS NULL THEN NULL
            ELSE CAST(coalesce(sum(TRY_CAST(json_extract(extra_info, '$.n_files') AS BIGINT)), 0) AS BIGINT)
       END AS n_files
FROM ev WHERE stage = 2 AND exit_code = 0 AND event_ts > (SELECT t FROM t)
  AND (coalesce(contains(json_extract_string(extra_info, '$.command'), 'cov'), false)
       OR coalesce(contains(json_extract_string(extra_info, '$.command'), 'vcf'), false))"""

OPERATION_TRANSITIONS_SQL = """
SELECT event_ts, stage, exit_code,
       CAST(lag(stage, 1, -1) OVER (ORDER BY event_ts, stage, exit_code) AS INTEGER) AS last_stage,
       CAST(lag(exit_code, 1, -1) OVER (ORDER BY event_ts, stage, exit_code) AS INTEGER) AS last_exit_code
FROM operation_log"""


REGISTER_SQL_SQL = _with(VCF_CHAIN, META, LINEAGE) + """
SELECT l.variant_id, count(DISTINCT v.ena_run) AS n_runs
FROM vcf v JOIN lineage l ON l.ena_run = v.ena_run
WHERE v.gene_name = 'S' AND v.hgvs_p = 'p.Asn501Tyr'
GROUP BY l.variant_id"""


LINEAGE_FIRST_SEEN_SQL = _with(VCF_CHAIN, META, LINEAGE, _eligible("e", after="2020-01-01")) + """
SELECT e.country, l.variant_id, min(e.collection_date) AS first_seen,
       max(e.collection_date) AS last_seen, count(*) AS n_samples
FROM e JOIN lineage l USING (ena_run)
WHERE l.variant_id NOT IN ('Other variant', 'Not analysed yet ')
GROUP BY e.country, l.variant_id"""


LATEST_OPERATIONS_SQL = """
SELECT event_ts, stage, exit_code, extra_info FROM operation_log
ORDER BY event_ts DESC NULLS LAST, stage DESC NULLS LAST, exit_code DESC NULLS LAST,
         extra_info DESC NULLS LAST
LIMIT 1"""


SEARCH_TIMELINE_LONG_SQL = _SEARCH_WITH + """
SELECT collection_date, country, 'Other variant' AS name, other_count AS value FROM timeline
UNION ALL SELECT collection_date, country, 'Selected variant', variant_count FROM timeline"""

SQL_MUTATION_SEARCH_SQL = _SEARCH_WITH + """
SELECT 1 AS search, country, count FROM search_countries
UNION ALL
SELECT 2, country, count(*) FROM (SELECT DISTINCT ena_run, country, collection_date FROM aa WHERE hgvs_p = 'p.Asp614Gly')
GROUP BY country"""

LOAD_PRIMERS_SQL = """
SELECT p.chrom, p.start + 1 AS start, p."end", p.name, p.primerpool, p.strand, coalesce(upper(p.sequence), (
  SELECT min(upper(s.sequence)) FROM primer_sequences s WHERE upper(s.name) = upper(p.name))) AS sequence
FROM (SELECT DISTINCT * FROM primer_scheme) p"""

AMPLICON_DROPOUT_SQL = _with(VCF_CHAIN, COVERAGE, META, LINEAGE) + """,
sides AS (
  SELECT regexp_extract(name, '^(.+)_([0-9]+)_(LEFT|RIGHT)(_alt[0-9]+)?$', ['scheme', 'amplicon', 'side', 'alt']) AS s, start, "end"
  FROM primer_scheme),
inserts AS (
  SELECT s.scheme AS scheme, CAST(s.amplicon AS INTEGER) AS amplicon,
         max("end") FILTER (WHERE s.side = 'LEFT') + 1 AS a, min(start) FILTER (WHERE s.side = 'RIGHT') AS b
  FROM sides WHERE s.scheme <> '' GROUP BY ALL HAVING a <= b),
judged AS (
  SELECT i.scheme, i.amplicon, l.variant_id, list_avg(list_slice(c.depth, i.a, i.b)) AS mean
  FROM (SELECT ena_run, any_value(depth) AS depth FROM coverage_files JOIN cov_intact USING (snapshot, member) GROUP BY ena_run) c
  JOIN lineage l USING (ena_run) CROSS JOIN inserts i)
SELECT scheme, amplicon, variant_id, count(*) FILTER (WHERE mean <= 30) AS n_low, count(*) AS n_all,
       count(*) FILTER (WHERE mean <= 30) / count(*) * 100 AS pct
FROM judged GROUP BY ALL"""

PRIMER_SITE_MUTATIONS_SQL = _with(VCF_CHAIN) + """
SELECT p.name, p.start + 1 AS start, p."end", v.pos, v.ref, v.alt, count(DISTINCT v.ena_run) AS n_run,
       (SELECT count(DISTINCT ena_run) FROM vcf) AS n_all,
       count(DISTINCT v.ena_run) / (SELECT count(DISTINCT ena_run) FROM vcf) * 100 AS pct
FROM (SELECT DISTINCT name, start, "end" FROM primer_scheme) p
JOIN vcf v ON v.pos <= p."end" AND v.pos + length(v.ref) - 1 >= p.start + 1
WHERE v.alt IS NOT NULL AND (coalesce(v.af > 0.5, false) OR coalesce(v.major = 1, false))
GROUP BY ALL"""

MUTATION_PREVALENCE_SQL = _with(VCF_CHAIN, META, _eligible("e", after="2020-03-15")) + """,
analysed AS (
  SELECT row_number() OVER () AS sample, ena_run, country, CAST(isoyear(collection_date) AS INTEGER) AS date_year,
         CAST(week(collection_date) AS INTEGER) AS date_week
  FROM e WHERE ena_run IN (SELECT ena_run FROM vcf)),
weeks AS (SELECT country, date_year, date_week, count(*) AS n_all FROM analysed GROUP BY ALL)
SELECT country, date_year, date_week, v.gene_name, v.hgvs_p, count(DISTINCT sample) AS n, any_value(n_all) AS n_all,
       count(DISTINCT sample) / any_value(n_all) * 100 AS pct
FROM analysed JOIN weeks USING (country, date_year, date_week) JOIN vcf v USING (ena_run)
WHERE v.gene_name IS NOT NULL AND v.hgvs_p IS NOT NULL GROUP BY ALL"""

NORMALIZED_REPORTS_SQL = _with(VCF_CHAIN, META, LINEAGE) + """,
runs AS (
  SELECT ena_run, clean_collection_date AS collection_date, clean_host, coalesce(a.country_name, clean_country) AS country
  FROM (SELECT * FROM meta WHERE ena_run IS NOT NULL QUALIFY row_number() OVER (
          PARTITION BY ena_run ORDER BY clean_collection_date NULLS LAST, clean_country NULLS LAST, clean_host NULLS LAST) = 1)
  LEFT JOIN country_aliases a ON a.alias = clean_country),
cohort AS (SELECT * FROM runs WHERE clean_host = 'Homo sapiens' AND collection_date > DATE '2020-01-01' AND country IS NOT NULL),
days AS (SELECT collection_date, country, count(*) AS n_all FROM cohort GROUP BY ALL)
SELECT collection_date, country, variant_id, count(*) AS n, any_value(n_all) AS n_all, count(*) / any_value(n_all) * 100 AS pct
FROM cohort JOIN days USING (collection_date, country) JOIN lineage USING (ena_run) GROUP BY ALL"""

WITHDRAW_RUNS_SQL = _with(RUN_FILES, VCF_CHAIN, COVERAGE, META) + """
SELECT b.ena_run, (SELECT count(*) FROM vcf_all v WHERE v.ena_run = b.ena_run) AS vcf_rows,
       (SELECT count(*) FROM cov c WHERE c.ena_run = b.ena_run) AS cov_rows,
       (SELECT count(*) FROM meta m WHERE m.ena_run = b.ena_run) AS meta_rows
FROM blocklist b"""


MUTATION_INDEX_SQL = _SEARCH_WITH + """,
carried AS (SELECT DISTINCT ena_run, hgvs_p, TRY_CAST(nullif(regexp_extract(hgvs_p, '[0-9]+'), '') AS INTEGER) AS pos_aa FROM aa)
SELECT hgvs_p, c.pos_aa, count(*) AS n_runs, count(*) FILTER (WHERE l.ena_run IS NULL) AS n_covered
FROM carried c LEFT JOIN low_codons l ON l.ena_run = c.ena_run AND l.pos_aa = c.pos_aa
GROUP BY ALL"""

COVERAGE_GAPS_SQL = _with(COVERAGE) + """,
low AS (SELECT ena_run, pos, min(coverage) AS coverage FROM cov WHERE coverage <= 30 GROUP BY ALL),
stretches AS (SELECT *, pos - row_number() OVER (PARTITION BY ena_run ORDER BY pos) AS stretch FROM low)
SELECT ena_run, min(pos) AS start_pos, max(pos) AS end_pos, min(coverage) AS min_depth
FROM stretches GROUP BY ena_run, stretch"""

ASSIGN_CALL_KEYS_SQL = _with(DELIVERED_VCF, SCANNED) + """,
delivered AS (
  SELECT DISTINCT p.snapshot, p.ena_run, p.pos, p.ref, p.alt FROM parsed p
  WHERE p.pos IS NOT NULL AND p.ref IS NOT NULL AND p.alt IS NOT NULL
    AND (p.snapshot, p.member) IN (SELECT (snapshot, member) FROM vcf_verdict WHERE integrity = 'ok')),
firsts AS (SELECT ena_run, pos, ref, alt, min(snapshot) AS snapshot FROM delivered GROUP BY ALL),
new AS (SELECT snapshot, count(*) AS n FROM firsts GROUP BY ALL),
loads AS (SELECT snapshot, count(*) AS n_calls, coalesce(any_value(n), 0) AS n_new FROM delivered LEFT JOIN new USING (snapshot) GROUP BY ALL),
upto AS (SELECT *, sum(n_new) OVER (ORDER BY snapshot) AS upto FROM loads)
SELECT snapshot, n_calls, n_new, CASE WHEN n_new > 0 THEN CAST(upto - n_new AS BIGINT) END AS first_key,
       CASE WHEN n_new > 0 THEN CAST(upto - 1 AS BIGINT) END AS last_key
FROM upto"""

CHECK_CALLS_SQL = _with(DELIVERED_VCF, SCANNED, META) + f""",
loaded AS (SELECT p.* FROM parsed p JOIN vcf_intact i USING (snapshot, member)),
entries AS (
  SELECT snapshot, ena_run, line_no, string_split(e, '|')[2] AS annotation, string_split(e, '|')[3] AS impact
  FROM (SELECT *, unnest(string_split(ann, ',')) AS e FROM loaded WHERE ann <> '')),
broken AS (
  SELECT snapshot, ena_run, line_no, 'duplicate_call' AS rule FROM (
    SELECT *, count(*) OVER (PARTITION BY ena_run, pos, ref, alt) AS n FROM loaded) WHERE n > 1
  UNION ALL SELECT snapshot, ena_run, line_no, 'no_annotation' FROM loaded WHERE coalesce(ann, '') = ''
  UNION ALL SELECT snapshot, ena_run, line_no, 'unknown_run' FROM loaded WHERE ena_run NOT IN (SELECT ena_run FROM meta WHERE ena_run IS NOT NULL)
  UNION ALL SELECT snapshot, ena_run, line_no, 'bad_impact' FROM entries WHERE impact <> '' AND impact NOT IN ({_lit_list(ANNOTATION_IMPACTS)})
  UNION ALL SELECT snapshot, ena_run, line_no, 'bad_annotation' FROM entries WHERE annotation <> '' AND annotation NOT IN ({_lit_list(ANNOTATIONS)}))
SELECT snapshot, ena_run, line_no, list_sort(list(DISTINCT rule)) AS violations FROM broken GROUP BY ALL"""

INCREMENTAL_REPORTS_SQL = _with(RUN_FILES, VCF_CHAIN, META, LINEAGE, SHARE) + """,
first_files AS (SELECT ena_run, min(snapshot) AS step FROM vcf_verdict GROUP BY ALL),
cohort AS (SELECT e.ena_run, e.collection_date, e.country, l.variant_id FROM eligible_daily e JOIN lineage l USING (ena_run)),
moves AS (
  SELECT f.step, c.collection_date, c.country, m.variant_id, m.change
  FROM cohort c JOIN first_files f USING (ena_run), LATERAL (VALUES (c.variant_id, 1), ('Not analysed yet ', -1)) m(variant_id, change)
  UNION ALL SELECT 'withdrawn', collection_date, country, variant_id, -1 FROM cohort WHERE ena_run IN (SELECT ena_run FROM blocked)),
changes AS (SELECT step, collection_date, country, variant_id, sum(change) AS change FROM moves GROUP BY ALL HAVING sum(change) <> 0),
starts AS (SELECT collection_date, country, 'Not analysed yet ' AS variant_id, count(*) AS n FROM cohort GROUP BY ALL),
upto AS (
  SELECT c.*, coalesce(s.n, 0) + sum(change) OVER (PARTITION BY collection_date, country, variant_id ORDER BY step) AS n_after
  FROM changes c LEFT JOIN starts s USING (collection_date, country, variant_id))
SELECT step, collection_date, country, variant_id, CAST(n_after - change AS BIGINT) AS n_before, CAST(n_after AS BIGINT) AS n_after FROM upto"""

STREAM_STAGE_OUTAGES_SQL = """
WITH e AS (SELECT DISTINCT stage, event_ts, exit_code FROM operation_log),
begun AS (SELECT *, exit_code <> 0 AND coalesce(lag(exit_code) OVER (PARTITION BY stage ORDER BY event_ts, exit_code), 0) = 0 AS first FROM e),
starts AS (SELECT stage, event_ts, exit_code FROM begun WHERE first),
ends AS (SELECT s.stage, s.event_ts AS started_ts, s.exit_code AS code,
                (SELECT min(event_ts) FROM e WHERE e.stage = s.stage AND e.exit_code = 0 AND e.event_ts > s.event_ts) AS ended_ts FROM starts s)
SELECT n.stage, n.started_ts, n.ended_ts, count(*) AS n_failed, arg_max(e.exit_code, (e.event_ts, e.exit_code)) AS last_exit_code
FROM ends n JOIN e ON e.stage = n.stage AND e.exit_code <> 0 AND (e.event_ts, e.exit_code) >= (n.started_ts, n.code)
                  AND (n.ended_ts IS NULL OR e.event_ts < n.ended_ts)
GROUP BY n.stage, n.started_ts, n.ended_ts"""


def all_sql() -> dict[str, str]:
    """Result name -> reference SQL, for every result SQL can state."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    return out
