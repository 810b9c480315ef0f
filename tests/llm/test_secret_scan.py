"""The secret scan on made-up credentials and look-alikes."""

from __future__ import annotations

import random
from hashlib import sha1, sha256

from pyspark.sql import functions as F

from arcmirror.llm.secret_scan import find_secrets, propose

SCHEMA = "doc_id long, text string, token string, score int"


def made_up(rng, k):
    """A text piece before a token, the token, and whether it is a secret."""
    code = sha1(str((k, rng.random())).encode()).hexdigest()
    return rng.choice([
        ('token = "', code, 1), ("password=", code[:18], 1), ("uses ", "AKIA" + code[:16].upper(), 1),
        ("commit ", code, 0), ("see ", "/objects/ab/" + code, 0), ("card ", str(int(code, 16))[:16], 0), ("the ", f"something{k}word", 0)])


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    findings = [(before, token, " and", label) for before, token, label in (made_up(rng, k) for k in range(1500))]
    texts, secrets, alarms = [], set(), set()
    for k in range(300):
        before, token, label = made_up(rng, 10_000 + k)
        texts.append((k, f"Some words here {before}{token} and something more.", "x", 1))
        (secrets if label else alarms).add((k, sha256(token.encode()).hexdigest()))
    texts += [(900, None, "", 0), (901, "", "", 0), (902, "no digits", "", 0)]
    got = find_secrets(spark.createDataFrame(texts, SCHEMA),
                       spark.createDataFrame(findings, "before string, token string, after string, label int"))
    found = {(r.doc_id, r.token_sha256) for r in got.collect()}
    assert len(found & secrets) >= 0.95 * len(secrets)
    assert len(found - secrets) <= 0.05 * len(alarms)
    assert find_secrets(spark.createDataFrame([], SCHEMA), spark.createDataFrame(
        findings, "before string, token string, after string, label int")).count() == 0


def test_whole_values_are_proposed(spark):
    """All credentials here are made up for the test."""
    key = "aB3+" * 300
    cases = {
        f"key material {key}== ends": [key + "=="], "x" * 300 + "1 b": ["x" * 300 + "1"],
        "password=hunter and more": ["hunter"], "Password: a&b!c=d:e, then": ["a&b!c=d:e"],
        'set "pwd": "two words; it\'s" }': ["two words; it's"], "secret='p$' or": ["p$"], "passwd=" + "&!" * 900: ["&!" * 900],
        "no secrets = here: none": [], "id_of_build_12=abcdefghijk34": ["id_of_build_12=", "abcdefghijk34"],
    }
    table = spark.createDataFrame([(t,) for t in cases], "text string")
    got = {r.text: [f.token for f in r.found] for r in table.select("text", propose(F.col("text")).alias("found")).collect()}
    assert got == cases


def test_short_and_long_secrets_are_found(spark):
    """All credentials here are made up for the test."""
    rng = random.Random(9)
    signs = lambda n: "".join(rng.choices("abcdefgh&!%$", k=n))
    findings = [(before, token, " and", label) for before, token, label in (made_up(rng, k) for k in range(1000))]
    findings += [("password=", signs(rng.randrange(5, 12)), " and", 1) for _ in range(300)]
    findings += [('token = "', sha256(str(k).encode()).hexdigest() * 12, '"', 1) for k in range(300)]
    secrets = [signs(8), sha256(b"long").hexdigest() * 12]
    texts = [(0, f"Use password={secrets[0]} and go.", "", 0), (1, f'Use token = "{secrets[1]}" and go.', "", 0)]
    got = find_secrets(spark.createDataFrame(texts, SCHEMA),
                       spark.createDataFrame(findings, "before string, token string, after string, label int")).collect()
    assert {(r.doc_id, r.token_sha256) for r in got} == {(k, sha256(s.encode()).hexdigest()) for k, s in enumerate(secrets)}
