"""Every stage of the corpus pipeline on odd rows, empty tables and columns named like its own results."""

import random
from collections import Counter

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, size int, Target string, source_size int, repeats int, copy int, text_hash string, other int, shard string, text_ string"
DRAW = random.Random(6)
PASSAGE = " ".join(f"question{i}" for i in range(30))


def prose(words=120):
    return " ".join("".join(DRAW.choices("abcdefgh", k=5)) + ("." if i % 11 == 10 else "") for i in range(words)) + "."


def row(doc_id, text, source="a"):
    return (doc_id, text, "en", source, len(text or ""), f"q{doc_id}", 7, "t", 8, 9, 10, "h", 11, "s", "x")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("benchmark"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def rows():
    first = prose()
    texts = [first, first + " More.", prose() + "\n" + PASSAGE, prose() + "\nHome\n", None, "", "short", prose(3000)] + [prose() for _ in range(12)]
    found = [row(i, t, DRAW.choice(["a", "b", None])) for i, t in enumerate(texts)]
    return found + [found[9], found[9], row(None, prose()), row(None, None, None)]


def applied(spark, folder, rows, stage):
    result = STAGES[stage](spark, spark.createDataFrame(rows, SCHEMA), folder)
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    assert result.columns == names + (["shard_"] if stage == "sharding" else [])
    return [tuple(r) for r in result.collect()]


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables_stay_empty(spark, folder, stage):
    assert applied(spark, folder, [], stage) == []


def test_quality_rules_drop_documents_and_lines(spark, folder, rows):
    found = applied(spark, folder, rows, "quality rules")
    expected = [r for r in rows if r[1] and len(r[1].split()) >= 50]
    clean = [(*r[:1], r[1].replace("\nHome\n", "\n"), *r[2:4], len(r[1].replace("\nHome\n", "\n")), *r[5:]) for r in expected]
    assert Counter(found) == Counter(clean)


def test_one_of_each_group_of_copies_stays(spark, folder, rows):
    found = applied(spark, folder, rows, "near duplicates")
    assert Counter(found) == Counter(set(rows) - {rows[1]})


def test_documents_with_benchmark_items_go(spark, folder, rows):
    found = applied(spark, folder, rows, "benchmark decontamination")
    assert Counter(found) == Counter(r for r in rows if r != rows[2])


def test_the_mix_repeats_rows_without_changing_them(spark, folder, rows):
    found = Counter(applied(spark, folder, rows, "source mixing"))
    assert set(found) <= set(rows) and max(n / rows.count(r) for r, n in found.items()) <= 2
    words = lambda rs: sum(len((r[1] or "").split()) for r in rs)
    assert words(found.elements()) > words(rows)


def test_every_row_gets_a_shard(spark, folder, rows):
    found = applied(spark, folder, rows, "sharding")
    assert Counter(r[:-1] for r in found) == Counter(rows)
    assert len({(r[0], r[-1]) for r in found}) == len({r[0] for r in found}) and all(0 <= r[-1] < 16 for r in found)


def test_all_stages_together(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in result} <= {0, 3, 7, *range(8, 20), None} and len(result) > 15
    assert all(r["quality"] == f"q{r['doc_id']}" and r["size"] == 7 and r["Target"] == "t" for r in result)
