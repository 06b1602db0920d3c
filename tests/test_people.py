"""Person extraction rules on sentences built for the test (the names are made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from gleaner.functions.people import confidence, initials_matches, nickname_matches, sentences, with_rule_people
from gleaner.plans.news import role_near_mention


def _people(spark, rows):
    df = spark.createDataFrame(rows, "text string, cands array<string>")
    out = with_rule_people(df.withColumn("case", F.col("text")), "text", "p", model_candidates="cands")
    return [(r["case"], r["p"], r["c"]) for r in
            out.select("case", "p", F.transform("p", confidence).alias("c")).collect()]


def test_rule_cases(spark):
    rows = [
        ("The team was led by Kenneth (K.C.) Sands and KC Sands.", ["Kenneth Sands"]),
        ("Counsel JP Moreau advised US Steel.", []),
        ("The team met. JP Moreau spoke.", []),
        ("Counsel JP Li spoke.", []),
        ("No role words here.", ["Ana Ruiz", "ANA RUIZ", "Madonna"]),
        ("No role words here.", ["Maria de la Cruz Lopez"]),
        ("The team was led by Orla (O.B.) Fenwick and OB Fenwick.", []),
    ]
    got = {(t, tuple(c)): (p, s) for (t, c), (_, p, s) in zip(rows, _people(spark, rows))}
    assert got[(rows[0][0], ("Kenneth Sands",))] == (["Kenneth (KC) Sands"], [0.895])
    assert got[(rows[1][0], ())] == (["JP Moreau"], [0.845])
    assert got[(rows[2][0], ())] == ([], [])
    assert got[(rows[3][0], ())] == ([], [])
    assert got[(rows[4][0], ("Ana Ruiz", "ANA RUIZ", "Madonna"))] == (["Ana Ruiz"], [0.845])
    assert got[(rows[5][0], ("Maria de la Cruz Lopez",))] == (["Maria de la Cruz Lopez"], [0.757])
    assert got[(rows[6][0], ())] == (["Orla (OB) Fenwick"], [0.895])


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert with_rule_people(df.withColumn("case", F.col("text")), "text", "p").first()["p"] is None


def test_matches(spark):
    df = spark.createDataFrame([("led by Orla (O.b.) Fenwick; US Corvane and KC Fenwick met JP Li",)], "s string")
    row = df.select(nickname_matches(F.col("s")).alias("n"), initials_matches(F.col("s")).alias("i")).first()
    assert [tuple(m) for m in row["n"]] == [("Orla (Ob) Fenwick", "OB Fenwick", "Orla Fenwick")]
    assert [(m["name"], m["kept"]) for m in row["i"]] == [("US Corvane", False), ("KC Fenwick", True)]


def test_sentence_split_keeps_abbreviations(spark):
    df = spark.createDataFrame([("Mr. Li met K.C. Sands in Washington D.C. today. Next one! Last?",)], "t string")
    assert df.select(sentences(F.col("t"))).first()[0] == [
        "Mr. Li met K.C. Sands in Washington D.C. today.", "Next one!", "Last?"]


def test_confidence_table(spark):
    names = {"Ana Ruiz": 0.845, "Ana 2 Ruiz": 0.775, "Ana & 2 Ruiz": 0.705, "A B C D E": 0.757,
             "A B C D 5": 0.688, "A & C D 5": 0.617, "Ana (AR) Ruiz": 0.895, "A (B) C D E": 0.807,
             "A (B) C D 5": 0.738, "A (B) & D 5": 0.667}
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r[0]: r[1] for r in df.select("n", confidence(F.col("n"))).collect()}
    assert got == names


def test_texts_are_flattened_once_beside_listed_names(spark, tiny):
    """Each cleaning step has Python workers of its own; a second pass over the texts would double them."""
    plan = role_near_mention(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 2
