"""Labelled findings to train the filter of secrets with.

No text is labelled with its credentials, and real ones must not be stored. So credentials and harmless
lookalikes are made up in the forms that both take in configuration files, addresses, logs and prose. All values come from hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import once


def labelled_findings(docs: DataFrame, least: int = 2000) -> DataFrame:
    """Rows (before, candidate, after, secret): one made-up finding next to the first words of each document, and `least` without a document."""
    alone = docs.sparkSession.range(least).select(F.lit("").alias("text"), F.col("id").cast("string").alias("doc_id"))
    shown = docs.where("text is not null").select("text", F.col("doc_id").cast("string").alias("doc_id")).unionByName(alone)
    shown = shown.select(F.substring("text", 1, 30).alias("words"), F.xxhash64("doc_id", "text").alias("kind"), *(F.sha2(F.concat_ws("", F.lit(s), "doc_id"), 256).alias(s) for s in "ab"))
    mixed = F.substring(F.regexp_replace(F.base64(F.unhex("a")), "[+=/]", "Q"), 1, 32)
    hexed, digits = F.substring("a", 1, 40), F.substring(F.regexp_replace("a", "[a-f]", "7"), 1, 16)
    letters = F.translate(mixed, "0123456789", "gHjKmNpQrS")
    word = F.lower(F.substring(letters, 1, 6))
    name = F.initcap(F.substring(letters, 7, 5))
    short = F.concat(F.substring(letters, 1, 5), F.lit("!"), F.substring(digits, 1, 3))
    #: Text before a finding, the finding, the text after it, and whether it is a credential.
    kinds = [
        ('token = "', hexed, '"', 1), ("api_key: ", mixed, " ", 1), ("password=", F.substring(mixed, 1, 20), "\n", 1), ("Authorization: Bearer ", mixed, " ", 1), ('secret = "', F.concat(F.lit("AKIA"), F.upper(F.substring("b", 1, 16))), '"', 1),
        ("commit ", hexed, " ", 0), ("", digits, " ", 0), ("request id ", F.concat_ws("-", F.substring("a", 1, 8), F.substring("a", 9, 4), F.substring("a", 13, 12)), " ", 0), ("see ", F.concat(F.lit("/static/assets/image-"), F.substring("b", 1, 12)), ".png", 0), ('token = "', F.concat(F.lit("your-token-here-"), F.substring(digits, 1, 3)), '"', 0),
        ("TOKEN=", F.concat(F.lit("ghp_"), mixed), "\n", 1), ("https://host.example/?access_token=", letters, "&page=2", 1), ("key ", F.substring(letters, 1, 20), " ", 1), ("password: ", short, "\n", 1), ("DB_PASSWORD='", F.substring(letters, 1, 10), "'", 1),
        ("password: ", F.concat(word, F.substring(digits, 1, 1)), "\n", 1), ("the password is ", F.concat(word, F.substring(digits, 1, 2)), " ", 1), ("pwd=", F.concat(name, F.substring(digits, 1, 4)), " ", 1),
        ("The author: ", name, " ", 0), ("Authors: ", name, ", ", 0), ("passage: ", name, " ", 0), ("keyword: ", word, " ", 0), ("authored-by: ", F.concat(word, F.substring(digits, 1, 1)), "\n", 0), ("key: ", name, " ", 0),
        ("", F.lit("internationalization"), " ", 0), ("export ", F.lit("AWS_SECRET_ACCESS_KEY"), "=changeme", 0), ("https://host.", F.lit("example/articles/culture/museums"), " ", 0), ("the key: ", F.lit("patience"), " ", 0), ("password: ", F.lit("required"), "\n", 0), ("new ", F.lit("AbstractConnectionFactory"), "(", 0),
    ]
    # One branch is computed for each row.
    kind, row = F.pmod("kind", F.lit(len(kinds))), F.lit(None)
    for k, (b, c, a, y) in enumerate(kinds):
        row = F.when(kind == k, F.struct(F.concat("words", F.lit(f" {b}")).alias("before"), c.alias("candidate"), F.lit(a).alias("after"), F.lit(y).alias("secret"))).otherwise(row)
    return shown.select(once(row).alias("row")).select("row.*")
