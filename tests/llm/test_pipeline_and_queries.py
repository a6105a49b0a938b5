"""The stages of the corpus pipeline on odd rows, and the folder queries against plain Python."""

import os
import random
import zlib

import pytest
from tokenizers import Tokenizer

from genowatch.llm import queries

corpus_pipeline = pytest.importorskip("corpus_pipeline")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, verdict int"


def made_up_text(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: shared and null ids, an exact copy, a leaked passage, a short text and an empty one."""
    leak = made_up_text(900, 30)
    texts = [(i, made_up_text(i)) for i in range(40)]
    texts += [(50, texts[3][1]), (7, "one line of its own\n" + made_up_text(60)), (None, made_up_text(61)), (None, leak + " " + made_up_text(62)),
              (70, "A short note."), (71, ""), (72, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), 1) for i, t in texts], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_line_stage_finds_a_repeat_behind_another_opening(spark, folder):
    opening, first, second = made_up_text(70, 10), made_up_text(71, 15), made_up_text(72, 15).split()
    changed = [*second[:4], "new", *second[5:9], "words", *second[10:]]
    texts = [f"{opening} {rest}" for rest in (first, " ".join(second), " ".join(changed))]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, folder).orderBy("doc_id").collect()
    assert [(r.text, r.n_chars) for r in kept] == [(texts[0], len(texts[0])), (texts[1], len(texts[1])), ("", 0)]


def test_stages_keep_what_is_good(spark, folder):
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs, after = queries.table(spark, folder, "documents"), []
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, folder)
        after.append({(r.doc_id, (r.text or "")[:9]) for r in docs.collect()})
        assert docs.columns == queries.table(spark, folder, "documents").columns, name
    every = {(r.doc_id, (r.text or "")[:9]) for r in queries.table(spark, folder, "documents").collect()}
    assert every - after[0] <= {(71, ""), (72, "")} and (70, "A short n") in after[0]
    assert (None, made_up_text(61)[:9]) in after[3] and (None, made_up_text(900, 30)[:9]) in after[2] - after[3]
    assert sum(text == made_up_text(3)[:9] for _, text in after[2]) == 1  # one of two equal documents
    assert sum(i == 7 for i, _ in after[3]) == 2  # two documents that share an id
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.filter("piece = 0").count() == docs.count()
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting


def test_stages_of_an_empty_table(spark, folder):
    docs = queries.table(spark, folder, "documents").limit(0)
    for name, step in corpus_pipeline.STAGES:
        assert step(spark, docs, folder).collect() == [], name


def test_packed_and_stored_tokens_are_the_library_s(spark, folder):
    docs = {}
    for r in queries.table(spark, folder, "documents").filter("doc_id >= 10").collect():
        docs[r.doc_id] = r.text or ""

    def ids(file: str, text: str, end: int) -> list[int]:
        library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
        return [*library.encode(text, add_special_tokens=False).ids, end]

    def checksum(some: list[int]) -> int:
        return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in some))
    pieces = queries.packed_sequences(spark, folder).collect()
    for r in pieces:
        if r.doc_id in docs:
            own = ids("byte_bpe_50k.json", docs[r.doc_id], 2)
            assert r.ids_crc32 == checksum(own[r.start:r.start + r.length])
    places = {}
    for r in pieces:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in own[:i]) == at for own in map(sorted, places.values()) for i, (at, _) in enumerate(own))
    stored = {r.doc_id: r for r in queries.stored_tokens(spark, folder).collect()}
    for doc_id, text in docs.items():
        own = ids("word_bpe_49k.json", text, 1)
        assert (stored[doc_id].n_tokens, stored[doc_id].ids_crc32) == (len(own), checksum(own))


def test_round_trip_digests_and_folds(spark, folder):
    rows = queries.encoded_texts(spark, folder)
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "bigint", "string", "string"]
    assert rows.count() == queries.table(spark, folder, "documents").count()
    for r in queries.document_languages(spark, folder).collect():
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
