"""Candidates and the filter's accuracy on findings held out. All credentials are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimforge.llm.secret_examples import labelled_findings
from dimforge.llm.secret_findings import candidate_spans, common_words, covered, find_candidates, find_secrets, train_filter


def finding(rng):
    code = "".join(rng.choices("0123456789abcdef", k=40))
    key = "".join(rng.choices("ABCDEFGHJKabcdefghjk23456789", k=24)) + "7"
    return rng.choice([('token = "', code, '"', 1), ("api_key: ", key, " ", 1), ("commit ", code, " ", 0), ("see ", "/static/image-file-" + code[:8] + "1", ".png", 0), ("order ", str(rng.randrange(10**16, 10**17)), " ", 0)])


def test_filter_on_held_out_findings(spark):
    rng = random.Random(4)
    model = train_filter(spark.createDataFrame([finding(rng) for _ in range(400)], "before string, candidate string, after string, secret int"))
    tests = [finding(rng) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"some words {b}{c}{a}more") for i, (b, c, a, _) in enumerate(tests)], "doc_id long, text string")
    found = find_secrets(docs, model).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(200))
    right = sum((r["probability"] >= 0.5) == tests[r["doc_id"]][3] for r in found)
    assert right >= 190 and all(r["candidate"] == tests[r["doc_id"]][1] for r in found)


def test_odd_rows(spark):
    rows = [(1, None), (None, "x" * 200_000 + " key " + "a1" * 10), (2, ""), (2, "a1" * 8 + " " + "b2" * 8), (3, "longwordwithoutanydigit")]
    found = find_candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["at"], r["candidate"]) for r in found) == [("2", 0, "a1" * 8), ("2", 17, "b2" * 8), ("3", 0, "longwordwithoutanydigit"), ("None", 0, "x" * 200_000), ("None", 200_005, "a1" * 10)]


def test_every_form_of_assignment_is_found():
    # Made-up credentials.
    key, letters = "ghp_16C7e42F292c6912E7", "qWertZuiopAsdfGhjklY"
    forms = {
        f"TOKEN={key}\n": key, f"AWS_SECRET_ACCESS_KEY={key}": key, f"https://host.example/?access_token={key}&page=2": key, f"see {letters} there": letters, f"x={letters}==": letters + "==",
        "password=hunter2\n": "hunter2", "the password is hunter2.": "hunter2", '{"password": "two words"}': "two words", "pwd: 'a&b,c;d'": "a&b,c;d", "Authorization: Basic dXNlcjpwdw==": "dXNlcjpwdw==",
    }
    for text, secret in forms.items():
        assert secret in [text[a:b] for a, b in candidate_spans(text)], text
    assert candidate_spans("-" * 40 + " short words " + "=" * 40) == []


def test_training_forms_are_found_and_told_apart(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("Some words about a town").alias("text"))
    rows = labelled_findings(docs).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    texts = rows.select("doc_id", F.concat("before", "candidate", "after").alias("text"))
    wanted = rows.select("doc_id", "candidate", "secret")
    assert wanted.join(find_candidates(texts), ["doc_id", "candidate"], "left_anti").count() == 0
    found = find_secrets(texts, train_filter(rows.where("doc_id % 2 = 0").drop("doc_id"))).where("doc_id % 2 = 1")
    judged = wanted.join(found, ["doc_id", "candidate"]).select(((F.col("probability") >= 0.5) == (F.col("secret") == 1)).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.95


def test_names_and_short_passwords_are_told_apart(spark):
    # Made-up texts and credentials.
    docs = spark.createDataFrame([(1, "The author: Jane wrote it"), (2, "password: hunter2"), (3, "the key: patience and time"), (4, "export API_TOKEN=" + "q7Rt2" * 6)], "doc_id long, text string")
    known = train_filter(labelled_findings(docs), common_words(docs, min_count=1))
    found = {r["doc_id"]: r["probability"] >= 0.5 for r in find_secrets(docs, known).collect()}
    assert found == {1: False, 2: True, 3: False, 4: True}


def test_no_documents_have_no_findings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, probability int, candidate int")
    assert find_secrets(docs, train_filter(labelled_findings(docs), common_words(docs))).collect() == []


def test_dictionary_words_are_covered_from_left_to_right():
    assert covered("mysecretgarden-x7", frozenset(["secret", "garden", "cret"])) == 12
