"""Lookup and primer files round-trip through the typed loaders, and ad-hoc
SQL sees the tables, the result sets and the mutation-name function."""

from __future__ import annotations

import os

import pytest

from genowatch.plans.catalog import RESULT_SETS, register_function, register_sql
from genowatch.plans.warehouse import INPUT_TABLES, Warehouse
from genowatch.sources.lookups import LOOKUPS, load_lookup, load_primers
from tests.helpers import rows


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_bed7_primers_get_one_based_starts(spark, scratch):
    # primer names and sequences are made up for the test
    bed = _write(scratch, "scheme.bed",
                 "chrA\t30\t54\tamp1_LEFT\t1\t+\tACGTACGTACGTACGTACGTACGT\n"
                 "chrA\t1183\t1205\tamp1_RIGHT\t1\t-\tTTGCATTGCATTGCATTGCAGG\n")
    got = rows(load_primers(spark, bed))
    assert got == [("chrA", 31, 54, "amp1_LEFT", 1, "+", "ACGTACGTACGTACGTACGTACGT"),
                   ("chrA", 1184, 1205, "amp1_RIGHT", 1, "-", "TTGCATTGCATTGCATTGCAGG")]


def test_bed6_primers_right_join_sequences(spark, scratch):
    # made-up scheme: one placed primer, one unplaced, one without a sequence
    bed = _write(scratch, "v3.bed", "chrA\t30\t54\tp1_LEFT\t1\t+\nchrA\t385\t410\tp1_RIGHT\t1\t-\n")
    seq = _write(scratch, "v3.tsv", "p1_LEFT\t1\tACCA\t24\t41.67\t60.69\np9_LEFT\t2\tGGTT\t22\t50\t61\n")
    got = rows(load_primers(spark, bed, seq), ["name", "start", "sequence"])
    assert got == [("p1_LEFT", 31, "ACCA"), ("p9_LEFT", None, "GGTT")]


def test_country_lookup_keeps_namibia_and_unicode(spark, scratch):
    path = _write(scratch, "country_iso.tsv",
                  "iso_a3\tiso_a2\tcountry_name\tcountry_name_local\n"
                  "NAM\tNA\tNamibia\tNamibia\nCIV\tCI\tCôte d'Ivoire\tCôte d’Ivoire\n")
    got = rows(load_lookup(spark, "country_iso", path))
    assert got == [("CIV", "CI", "Côte d'Ivoire", "Côte d’Ivoire"), ("NAM", "NA", "Namibia", "Namibia")]


def test_gene_lookup_drops_index_and_bad_numbers_become_null(spark, scratch):
    genes = _write(scratch, "genes.csv", ",gene_id,gene_name\n0,GU280_gp10,N\n1,GU280_gp02,S\n")
    assert rows(load_lookup(spark, "gene", genes)) == [("GU280_gp02", "S"), ("GU280_gp10", "N")]
    pcr_cols = LOOKUPS["pcr_primers"][0].count(",") + 1
    line = "\t".join(["S"] * 8 + ["12", "x", "20"] + ["r"] * (pcr_cols - 11))
    pcr = _write(scratch, "pcr.tsv", "header\n" + line + "\n")
    r = load_lookup(spark, "pcr_primers", pcr).collect()[0]
    assert (r["target_sequence_start_pos"], r["target_sequence_end_pos"], r["primer_size_bp"]) == (12, None, 20)
    with pytest.raises(KeyError):
        load_lookup(spark, "no_such_lookup", pcr)


def test_sql_function_and_views(spark, data_dir):
    register_function(spark)
    got = spark.sql("SELECT convert_single_aa('N501Y'), convert_single_aa('D80A'), "
                    "convert_single_aa('n501y'), convert_single_aa(NULL)").collect()[0]
    assert tuple(got) == ("p.Asn501Tyr", "p.Asp80Ala", "p.n501y", None)
    names = register_sql(spark, Warehouse(spark, f"{data_dir}/sf0.001"))
    assert set(names) == set(INPUT_TABLES) | set(RESULT_SETS)
    n = spark.sql("SELECT count(*) FROM lineage").collect()[0][0]
    assert n == spark.sql("SELECT count(DISTINCT ena_run) FROM lineage").collect()[0][0]
    plan = spark.sql("SELECT * FROM vcf WHERE hgvs_p = convert_single_aa('N501Y')")._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_run_report_reader_keeps_text_and_rejects_empty(spark, scratch):
    from genowatch.operators.metadata import RAW_COLUMNS
    from genowatch.plans.store import EmptyInputError
    from genowatch.sources.reports import scan_metadata
    values = {c: "" for c in RAW_COLUMNS}
    values.update(run_accession="ERR1", country="Spain: Madrid", collection_date="2021-03",
                  host_tax_id="9606", base_count="")
    header = "\t".join(reversed(RAW_COLUMNS))
    line = "\t".join(values[c] for c in reversed(RAW_COLUMNS))
    path = _write(scratch, "report.tsv", header + "\n" + line + "\n")
    df = scan_metadata(spark, path)
    assert df.columns == RAW_COLUMNS and all(t == "string" for _, t in df.dtypes)
    r = df.collect()[0]
    assert (r["run_accession"], r["country"], r["collection_date"], r["host_tax_id"]) == (
        "ERR1", "Spain: Madrid", "2021-03", "9606")
    empty = _write(scratch, "empty.tsv", header + "\n")
    with pytest.raises(EmptyInputError):
        scan_metadata(spark, empty)


def test_definition_reader_handles_old_semicolon_exports(spark, scratch):
    from genowatch.operators.lineage import lineage_definitions
    from genowatch.sources.reports import DEFINITION_COLUMNS, read_lineage_defs
    header = ("WHO_label;pango;type_variant;description;amino_acid_change;protein_codon_position;"
              "REF_protein;ALT_protein;gene;effect;ref_pos_alt;ref;alt")
    rows_ = ["Alpha;B.1.1.7;VOC;First seen in the UK;N501Y;501;N;Y;S;missense_variant;A23063T;A;T",
             "Alpha;B.1.1.7;VOC;First seen in the UK;del69;69;;;S;deletion;TACATG21765T;TACATG;T"]
    path = os.path.join(scratch, "defs.csv")
    with open(path, "w", encoding="utf-8-sig") as fh:  # written with a byte-order mark
        fh.write("\n".join([header] + rows_) + "\n")
    raw = read_lineage_defs(spark, path, sep=";")
    assert raw.columns == DEFINITION_COLUMNS
    got = rows(lineage_definitions(raw), ["variant_id", "pos", "protein_codon_position", "ref"])
    assert got == [("Alpha", 21765, 69, "TACATG"), ("Alpha", 23063, 501, "A")]
