"""Record scanning, INFO parsing, annotation explosion and call filtering on
hand-built variant-call files that cover each platform layout and the dirty
cases of real deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from genowatch.operators import calls as C
from genowatch.sources.vcf import detect_platform, scan_vcf
from tests.helpers import ANN_TAIL, lines_df, record, rows, vcf_file

ANN = ("T|missense_variant" + ANN_TAIL + "|c.1841A>G|p.Asp614Gly|1841/3822|1841/3822|614/1273||"
       ",T|upstream_gene_variant|MODIFIER|ORF1ab|GU280_gp01|transcript|x|protein_coding|||||||100|")


def test_scan_vcf_nulls_qual_and_positions(spark):
    recs = [
        record(23403, "A", "G", "DP=100;AF=0.9", qual="49.7"),
        record(100, "C", "T", "DP=5", qual="None"),
        record("12x", "G", "A", "DP=5", qual="."),
        "MN908947.3\t300\t.\tNA\t.",  # truncated record: only 5 fields
    ]
    df = scan_vcf(lines_df(spark, vcf_file("dl-2021-01-04", "ERR1", recs)))
    got = rows(df, ["ena_run", "line_no", "pos", "ref", "alt", "qual", "filter", "info"])
    assert got == [
        ("ERR1", 5, 23403, "A", "G", 49, "PASS", "DP=100;AF=0.9"),
        ("ERR1", 6, 100, "C", "T", None, "PASS", "DP=5"),
        ("ERR1", 7, None, "G", "A", None, "PASS", "DP=5"),
        ("ERR1", 8, 300, None, None, None, None, None),
    ]


def test_parse_info_by_key_across_layouts(spark):
    recs = [
        # default layout
        record(1, "A", "G", f"DP=12;AF=0.25;SB=3;DP4=1,2,3,4;ANN={ANN}"),
        # nanopore layouts put keys elsewhere and add flags
        record(2, "C", "T", "AF=1.0;DP=40;MAJOR=1;INDEL;HRUN=2"),
        record(3, "G", "GA", "INDEL=0;DP=7;AF=.5;LOF=(S|GU280|1|1.00);NMD=(S|x|1|1.00)"),
        # a repeated key nulls every parsed column
        record(4, "T", "C", "DP=5;DP=6;AF=0.3"),
        record(5, "T", "A", "DP=abc;AF=1e-1;DP4=1,x"),
    ]
    df = C.parse_calls(scan_vcf(lines_df(spark, vcf_file("dl-2021-01-04", "ERR2", recs))))
    got = {r["pos"]: r for r in df.collect()}
    assert (got[1]["dp"], got[1]["af"], got[1]["sb"]) == (12, 0.25, 3)
    assert [got[1][c] for c in C.COUNT_COLUMNS] == [1, 2, 3, 4]
    assert got[1]["indel"] is None and got[1]["ann"].startswith("T|missense_variant")
    assert (got[2]["major"], got[2]["indel"], got[2]["hrun"], got[2]["af"]) == (1, True, 2, 1.0)
    assert got[3]["indel"] is False and got[3]["af"] == 0.5
    assert got[3]["lof"] == "(S|GU280|1|1.00)" and got[3]["nmd"] == "(S|x|1|1.00)"
    assert all(got[4][c] is None for c in ("dp", "af", "indel", "ann"))
    assert got[5]["dp"] is None and got[5]["af"] == 0.1
    assert got[5]["count_ref_forward_base"] == 1 and got[5]["count_ref_reverse_base"] is None


def test_explode_annotations_types_and_ordinals(spark):
    recs = [record(23403, "A", "G", f"DP=12;AF=0.9;ANN={ANN}"), record(5, "A", "C", "DP=1;AF=1;ANN=")]
    calls = C.parse_info(scan_vcf(lines_df(spark, vcf_file("s", "ERR3", recs))))
    e = C.explode_annotations(calls)
    got = rows(e, ["pos", "ann_num", "annotation", "hgvs_p", "cdna_pos", "cdna_length", "aa_pos",
                   "aa_length", "distance", "errors_warnings_info"])
    assert got == [
        (23403, 1, "missense_variant", "p.Asp614Gly", 1841, 3822, 614, 1273, None, None),
        (23403, 2, "upstream_gene_variant", None, None, None, None, None, 100, None),
    ]


def test_build_vcf_all_drops_flanking_but_keeps_ordinals(spark):
    only_flanking = "T|downstream_gene_variant|MODIFIER|N|x|transcript|x|protein_coding|||||||5|"
    ann2 = "T|upstream_gene_variant|MODIFIER|N|x|t|x|pc|||||||1|," + ANN.split(",")[0]
    recs = [record(10, "A", "T", f"AF=0.5;ANN={only_flanking}"),
            record(20, "A", "T", f"AF=0.5;ANN={ann2}"),
            record(20, "A", "T", f"AF=0.5;ANN={ann2}")]  # a call repeated within a file
    calls = C.parse_info(scan_vcf(lines_df(spark, vcf_file("s", "ERR4", recs))))
    out = C.build_vcf_all(calls)
    assert out.columns == C.VCF_ALL_COLUMNS
    assert rows(out, ["pos", "ann_num", "annotation", "cdna_pos__cdna_length"]) == [
        (20, 2, "missense_variant", "1841/3822"), (20, 2, "missense_variant", "1841/3822")]


def _wide(spark, data):
    schema = ", ".join(f"{c} {'double' if c == 'af' else 'int' if c in ('pos', 'ann_num', 'major') else 'string'}"
                       for c in ["ena_run", "pos", "ref", "alt", "af", "major", "ann_num", "annotation"])
    df = spark.createDataFrame(data, schema)
    for c in C.VCF_ALL_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*C.VCF_ALL_COLUMNS)


def test_filter_calls_threshold_and_first_annotation(spark):
    vcf_all = _wide(spark, [
        ("R", 1, "A", "G", 0.1, None, 2, "b"), ("R", 1, "A", "G", 0.1, None, 1, "a"),
        ("R", 2, "A", "G", 0.09, None, 1, "x"), ("R", 3, "A", "G", None, 1, 1, "y"),
        ("R", 4, "A", "G", 0.7, None, 3, "c"),
    ])
    got = rows(C.filter_calls(vcf_all), ["pos", "ann_num", "annotation"])
    assert got == [(1, 1, "a"), (4, 3, "c")]


def test_confident_calls_null_handling(spark):
    vcf = _wide(spark, [
        ("R", 1, "A", "G", 0.5, None, 1, "x"),   # exactly one half, no flag: out
        ("R", 2, "A", "G", 0.2, 1, 1, "x"),      # flagged major: in
        ("R", 3, "A", "G", None, 1, 1, "x"),     # only the flag decides
        ("R", 4, "A", "G", 0.51, 0, 1, "x"),
        ("R", 5, "A", "G", None, None, 1, "x"),
    ])
    assert [r[0] for r in rows(C.confident_calls(vcf), ["pos"])] == [2, 3, 4]


def test_detect_platform(spark):
    nano_new = vcf_file("s", "N1", [record(1, "A", "G", "DP=1;AF=1;MAJOR=1")], tool="bam_to_vcf.py")
    nano_old = vcf_file("s", "N2", [record(1, "A", "G", "DP=1;AF=1")], tool="bam_to_vcf.py")
    default = vcf_file("s", "D1", [record(1, "A", "G", "DP=1;AF=1;MAJOR=1")])
    short = [("s", "vcf/D2.annot.vcf.gz", 1, "##fileformat=VCFv4.0")]
    got = rows(detect_platform(lines_df(spark, nano_new + nano_old + default + short)))
    assert got == [("s", "D1", "default"), ("s", "D2", "default"),
                   ("s", "N1", "nanopore_new"), ("s", "N2", "nanopore")]


def test_explode_lof_pieces(spark):
    recs = [record(1, "A", "G", "AF=1;LOF=(S|a|1|1.00),(ORF|b|2|0.50),"), record(2, "A", "G", "AF=1")]
    calls = C.parse_info(scan_vcf(lines_df(spark, vcf_file("s", "ERR5", recs))))
    assert rows(C.explode_lof(calls), ["pos", "lof"]) == [(1, "(ORF|b|2|0.50)"), (1, "(S|a|1|1.00)")]


def test_empty_info_items_are_not_keys(spark):
    from genowatch.operators.integrity import vcf_integrity
    from tests.helpers import members_df
    recs = [record(1, "A", "G", "DP=5;;AF=0.5;"), record(2, "A", "G", "DP=5;AF=0.5;DP=6")]
    lines = lines_df(spark, vcf_file("s", "R1", recs[:1]) + vcf_file("s", "R2", recs[1:]))
    parsed = {r["ena_run"]: r for r in C.parse_calls(scan_vcf(lines)).collect()}
    assert (parsed["R1"]["dp"], parsed["R1"]["af"]) == (5, 0.5)
    assert (parsed["R2"]["dp"], parsed["R2"]["af"]) == (None, None)
    members = members_df(spark, [("s_0.tar.gz", "vcf/R1.annot.vcf.gz", 9, True),
                                 ("s_0.tar.gz", "vcf/R2.annot.vcf.gz", 9, True)])
    assert rows(vcf_integrity(members, lines), ["ena_run", "integrity"]) == [
        ("R1", "ok"), ("R2", "corrupt file")]


def test_long_annotations_are_kept_whole(spark):
    many = ",".join(["T|intron_variant|LOW|S"] * 60_000)
    calls = C.parse_info(scan_vcf(lines_df(spark, vcf_file("dl-2021-01-04", "ERR1", [record(1, "A", "T", f"DP=5;ANN={many}")]))))
    assert calls.select(F.length("ann")).first()[0] == len(many) > 1 << 20
