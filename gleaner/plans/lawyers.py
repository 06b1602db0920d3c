"""Jobs that bring articles and lawyer profiles together: who is named, and who works with whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.people import with_rule_people
from ..functions.text import name_key
from ..session import pin
from .news import LINK_COLUMNS, clean_rows, flat_text, link_mentions, publish_date
from .profiles import current_headers, parsed_lines, well_formed

#: A person written as initials and surname, such as ``KC Fenwick``.
INITIALS = r"^[A-Z]{2,4} "
#: Links of one article that are paired in one place.
TILE = 200


def _first_and_last(key: str) -> tuple[Column, Column, Column]:
    """Two ways to match a name key: by first and last word, and by first letter and last word; and if it has both words."""
    words = F.split(F.col(key), " ")
    first, last = words[0], F.element_at(words, -1)
    return F.concat(first, F.lit(" "), last), F.concat(F.left(first, F.lit(1)), F.lit("* "), last), F.size(words) >= 2


def match_people(people: DataFrame, headers: DataFrame) -> DataFrame:
    """Resolve people named in articles to profiles, and tell how sure that is.

    ``people`` has one row per (article, person_no, person) with the article's
    ``lawyer_link`` list. A profile fits if first and last word of the name
    keys are equal; for initials with a surname the first letter is enough. If
    the article links to any fitting profile, only linked ones count.
    ``profile_id`` is null unless exactly one profile remains.

    Profiles are counted per match key before they meet the people, so a
    common name costs one row, however many bear it.
    """
    by_words, by_letter, whole = _first_and_last("key")
    known = headers.withColumn("key", name_key(F.col("name"))).where(whole).select(
        F.col("id").alias("profile_id"), F.col("url").alias("profile_url"), F.explode(F.array(by_words, by_letter)).alias("match"))

    def counted(frame: DataFrame, *by: str) -> DataFrame:
        return frame.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.min("profile_id").alias("profile_id"))

    named = people.withColumn("key", name_key(F.col("person"))).withColumn(
        "match", F.when(whole, F.when(F.col("person").rlike(INITIALS), by_letter).otherwise(by_words)))
    links = people.select("article", F.explode(F.array_distinct("lawyer_link")).alias("profile_url")).distinct()
    linked = counted(links.join(known, "profile_url"), "article", "match").withColumnsRenamed(
        {"n": "linked_n", "profile_id": "linked_id"})
    found = named.join(linked, ["article", "match"], "left").join(counted(known, "match"), "match", "left")
    candidates = F.coalesce("linked_n", "n", F.lit(0)).cast("long")
    return found.select(
        "url", "person_no", "person", candidates.alias("candidates"), F.col("linked_n").isNotNull().alias("linked"),
        F.when(candidates == 1, F.when(F.col("linked_n").isNotNull(), F.col("linked_id")).otherwise(F.col("profile_id")))
        .alias("profile_id"))


def text_person_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every person that the rules find in an article, with the profile meant."""
    articles = flat_text(clean_rows(spark, base, "url", "text", "lawyer_link")).drop("text")
    people = pin(with_rule_people(articles, "clean_text", "people").withColumn("article", F.monotonically_increasing_id()))
    named = people.select("article", "url", "lawyer_link", F.posexplode("people").alias("p", "person")).select(
        "article", "url", "lawyer_link", (F.col("p") + 1).cast("int").alias("person_no"), "person")
    return match_people(named, current_headers(well_formed(parsed_lines(spark, base))))


def pairs_within(members: DataFrame, group: str, member: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every pair (a, b) of different ``member`` values of one ``group``, the smaller first.

    ``members`` has one row per group and member. A group is cut into tiles of
    about ``TILE`` members, and each two tiles meet in a place of their own,
    so a group of thousands is spread over many tasks.
    """
    tiles = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")).where(F.col(group).isNotNull())
    tile = F.pmod(F.xxhash64(member), "tiles")
    dealt = members.join(tiles, group).withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    dealt = dealt.select(group, member, *carry, "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    right = dealt.select(group, "low", "high", F.col(member).alias("b"), F.col("tile").alias("b_tile"))
    return dealt.withColumnRenamed(member, "a").join(right, [group, "low", "high"]).where(
        (F.col("a") < F.col("b")) & ((F.col("low") == F.col("high")) | (F.col("tile") != F.col("b_tile")))).select(group, "a", "b", *carry)


def lawyer_collaborations(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of lawyers linked from the same articles: how many, and the first and last publication date."""
    mentions = link_mentions(clean_rows(spark, base, *LINK_COLUMNS), F.lit(None).cast("timestamp_ntz"))
    dates = mentions.select("url", publish_date(F.col("datePublished")).alias("day")).groupBy("url").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    pairs = pairs_within(mentions.select("url", "lawyer_link").distinct(), "url", "lawyer_link").join(dates, "url")
    return pairs.groupBy(F.col("a").alias("lawyer_a"), F.col("b").alias("lawyer_b")).agg(
        F.count(F.lit(1)).alias("articles"), F.min("first").alias("first_published"), F.max("last").alias("last_published"))
