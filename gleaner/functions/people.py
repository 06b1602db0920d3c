"""Rule-based recognition of people named in role sentences, as column expressions.

Everything here is a built-in Spark expression (regular expressions and
higher-order functions over per-article arrays), so extraction runs in the
JVM with no shuffle: an article's sentences, matches and alias table live
in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import pin

#: Role words, matched case-insensitively as whole words.
ROLE_WORDS = ("partner", "partners", "associate", "associates", "counsel", "led by", "team",
              "director", "directors")
ROLE_PATTERN = r"(?i)\b(" + "|".join(ROLE_WORDS) + r")\b"

#: Letters allowed after the capital of a name part: ASCII lower case and
#: the Latin-1 letters À–Ö, Ø–ö and ø–ÿ.
_LATIN1 = "À-ÖØ-öø-ÿ"
_NAME_PART = rf"[A-Z][a-z{_LATIN1}'\-]+"
#: ``First (Nick) Last``: groups first, nick, last.
NICKNAME_PATTERN = rf"(?U)\b({_NAME_PART})\s*\(\s*([A-Za-z.]{{1,10}})\s*\)\s+({_NAME_PART})\b"
#: ``KC Last``: groups initials, surname.
INITIALS_PATTERN = rf"(?U)\b([A-Z]{{2,4}})\s+([A-Z][a-z{_LATIN1}][A-Za-z{_LATIN1}'\-]+)\b"
#: Upper-case company and place acronyms that are never initials.
ACRONYM_STOP_LIST = ("AIIB", "BV", "ESG", "GMBH", "INC", "IPO", "LLC", "LLP", "NV", "PC", "PLC",
                     "SA", "SAS", "SPL", "UAE", "UK", "US", "USA")

#: Sentence boundary: white space after ``.``, ``!``, ``?`` or ``;``, except
#: after a single letter with a dot (K.C., D.C., but not 5G.) or Mr./Ms./Mrs./Dr.
SENTENCE_BREAK = (
    r"(?U)(?<=[.!?;])"
    r"(?<!(?:^|[^\p{L}\p{N}])\p{L}\.)"
    r"(?<!\b(?:Mr|Ms|Mrs|Dr)\.)"
    r"\s+"
)

#: Confidence of a name by token count and penalty count (a digit, an ``&``),
#: plus 0.05 when the name holds both brackets.
CONFIDENCE = {
    ("short", 0): 0.845, ("short", 1): 0.775, ("short", 2): 0.705,
    ("long", 0): 0.757, ("long", 1): 0.688, ("long", 2): 0.617,
}
CONFIDENCE_BRACKETS = {
    ("short", 0): 0.895, ("short", 1): 0.825, ("short", 2): 0.755,
    ("long", 0): 0.807, ("long", 1): 0.738, ("long", 2): 0.667,
}


def sentences(text: Column) -> Column:
    """The trimmed, non-empty sentences of a flattened text, in order."""
    parts = F.split(text, SENTENCE_BREAK)
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != "")


def is_role_sentence(s: Column) -> Column:
    return s.rlike(ROLE_PATTERN)


def nickname_matches(s: Column) -> Column:
    """Array of (canonical, alias, first_last) structs for each match in ``s``."""
    first = F.regexp_extract_all(s, F.lit(NICKNAME_PATTERN), 1)
    nick = F.regexp_extract_all(s, F.lit(NICKNAME_PATTERN), 2)
    last = F.regexp_extract_all(s, F.lit(NICKNAME_PATTERN), 3)
    zipped = F.arrays_zip(first.alias("f"), nick.alias("n"), last.alias("l"))

    def one(m: Column) -> Column:
        n = F.regexp_replace(m["n"], r"\.", "")
        return F.struct(
            F.concat(m["f"], F.lit(" ("), n, F.lit(") "), m["l"]).alias("canonical"),
            F.concat(F.upper(n), F.lit(" "), m["l"]).alias("alias"),
            F.concat(m["f"], F.lit(" "), m["l"]).alias("first_last"),
        )

    return F.transform(zipped, one)


def initials_matches(s: Column) -> Column:
    """Array of (name, kept) structs for each initials-plus-surname match in ``s``."""
    caps = F.regexp_extract_all(s, F.lit(INITIALS_PATTERN), 1)
    last = F.regexp_extract_all(s, F.lit(INITIALS_PATTERN), 2)
    zipped = F.arrays_zip(caps.alias("c"), last.alias("l"))
    stop = F.array(*[F.lit(x) for x in ACRONYM_STOP_LIST])
    return F.transform(zipped, lambda m: F.struct(
        F.concat(m["c"], F.lit(" "), m["l"]).alias("name"), (~F.array_contains(stop, m["c"])).alias("kept"),
    ))


def dedup_key(name: Column) -> Column:
    """Key for de-duplicating names: white space collapsed, trimmed, ’ as ', lower case."""
    s = F.regexp_replace(name, r"(?U)\s+", " ")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(s, "’", "'"))


def confidence(name: Column) -> Column:
    """Shape-based confidence of a person name (see ``CONFIDENCE``)."""
    tokens = F.size(F.split(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+"))
    penalties = F.when(name.rlike(r"\p{Nd}"), 1).otherwise(0) + F.when(name.contains("&"), 1).otherwise(0)
    brackets = name.contains("(") & name.contains(")")
    size = F.when(tokens <= 4, "short").otherwise("long")
    expr = F.lit(0.0)
    for (band, pen), value in CONFIDENCE.items():
        with_b = CONFIDENCE_BRACKETS[(band, pen)]
        expr = F.when((size == band) & (penalties == pen),
                      F.when(brackets, F.lit(with_b)).otherwise(F.lit(value))).otherwise(expr)
    return F.when(tokens >= 2, expr).otherwise(F.lit(0.0))


def with_rule_people(df: DataFrame, text: str, out: str, model_candidates: str | None = None) -> DataFrame:
    """Add ``out``: the ordered array of distinct person names in each row's text.

    Candidates in order: the ``model_candidates`` array column (if given),
    then per role sentence each nickname match's canonical, alias and
    first-last spellings followed by its kept initials names. Aliases map to
    the canonical spelling for the whole article (the last definition wins);
    the first spelling of each ``dedup_key`` is kept; names without a space
    are dropped. Score each name with ``confidence``.

    Each step is its own projection so that no intermediate array is
    recomputed by the steps that read it, and the result is checkpointed
    without the text: exploding it must not copy the whole extraction into
    every field the optimizer prunes through the generator.
    """
    tmp = ["__role", "__ps", "__pairs", "__names", "__resolved", "__keys"]
    role = F.filter(sentences(F.col(text)), is_role_sentence)
    staged = df.withColumn("__role", role)
    staged = staged.withColumn("__ps", F.transform("__role", lambda s: F.struct(
        nickname_matches(s).alias("nick"), initials_matches(s).alias("init"))))
    nick_all = F.flatten(F.transform("__ps", lambda p: p["nick"]))
    pairs = F.flatten(F.transform(nick_all, lambda m: F.array(
        F.struct(F.lower(m["alias"]).alias("k"), m["canonical"].alias("v")),
        F.struct(F.lower(m["first_last"]).alias("k"), m["canonical"].alias("v")),
    )))
    rule_names = F.flatten(F.transform("__ps", lambda p: F.concat(
        F.flatten(F.transform(p["nick"], lambda m: F.array(m["canonical"], m["alias"], m["first_last"]))),
        F.transform(F.filter(p["init"], lambda m: m["kept"]), lambda m: m["name"]),
    )))
    names = rule_names if model_candidates is None else F.concat(
        F.coalesce(F.col(model_candidates), F.array().cast("array<string>")), rule_names)
    staged = staged.withColumn("__pairs", pairs).withColumn("__names", names)

    def resolve(n: Column) -> Column:
        hit = F.filter("__pairs", lambda p: p["k"] == F.lower(n))
        return F.coalesce(F.try_element_at(hit, F.lit(-1))["v"], n)

    staged = staged.withColumn("__resolved", F.transform("__names", resolve))
    staged = staged.withColumn("__keys", F.transform("__resolved", dedup_key))
    firsts = F.filter("__resolved", lambda n, i: F.array_position(F.col("__keys"), F.col("__keys")[i]) == i + 1)
    stripped = F.transform(firsts, lambda n: F.regexp_replace(n, r"(?U)^\s+|\s+$", ""))
    spaced = F.filter(stripped, lambda n: n.contains(" "))
    result = F.when(F.col(text).isNull(), F.lit(None)).otherwise(spaced)
    return pin(staged.withColumn(out, result).drop(*tmp, text))
