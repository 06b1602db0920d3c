"""Scraped law-firm news: raw, clean and mention layers and the reports built on them.

* raw: six scraped fields as received, list columns dropped when empty
  throughout, plus the run's load time;
* clean: the latest scrape of each raw url, every string decoded and
  Unicode-normalised, with a source tag, short id and key fingerprint;
* mentions: one row per linked lawyer and per person the rules find in
  the article text, tagged with source and score.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ..functions.keys import fingerprint, last_segment
from ..functions.people import (
    ROLE_PATTERN,
    confidence,
    initials_matches,
    is_role_sentence,
    nickname_matches,
    with_rule_people,
    sentences,
)
from ..functions.text import (
    clean_string,
    clean_string_array,
    finish_flat_text,
    flatten_text,
    name_key,
    trim_unicode,
)
from ..operators.graph import connected_components
from ..operators.ordering import number_rows
from ..operators.rows import drop_empty_array_columns, latest_by, union_same_schema
from ..session import RunStamp, scratch_path
from ..sources import commits
from .profiles import current_headers, parsed_lines, well_formed
from ..sources.tables import read_table

#: Source tag stamped on every clean row: the site the articles were scraped from.
SITE_PAGE = "cleary"
RAW_COLUMNS = ("headline", "datePublished", "lawyer_names", "lawyer_link", "text", "url")
CLEAN_COLUMNS = ("headline", "datePublished", "type", "url", "text", "lawyer_names", "lawyer_link",
                 "capabilities", "scraped_at", "site_page", "id", "hash_cols")
MENTION_BASE = ("article_id", "site_page", "datePublished", "headline", "url", "syncstartdatetime")
MENTION_COLUMNS = (*MENTION_BASE, "lawyer_link", "match_source", "score_ml", "persons_ml", "persons_ml_norm")
#: What link mentions are made of.
LINK_COLUMNS = ("id", "site_page", "datePublished", "headline", "url", "lawyer_link")
EXPECTED_TYPE = "deal brief"


# ---------------------------------------------------------------- building blocks

def records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "news_records")


def latest_scrapes(df: DataFrame) -> DataFrame:
    """One row per raw url: its latest scrape (a partial max, safe for hot urls)."""
    return latest_by(df, ["url"], ["scraped_at"])


def clean_articles(latest: DataFrame, site_page: str = SITE_PAGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every string and list column (except ``keep``) and add site_page, id and hash_cols."""
    cols = []
    for f in latest.schema.fields:
        t = f.dataType.simpleString()
        if f.name in keep:
            cols.append(F.col(f.name))
        elif t == "string":
            cols.append(clean_string(F.col(f.name)).alias(f.name))
        elif t == "array<string>":
            cols.append(clean_string_array(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    cleaned = latest.select(*cols).withColumn("site_page", F.lit(site_page))
    cleaned = cleaned.withColumn("id", last_segment(F.col("url")))
    return cleaned.withColumn("hash_cols", fingerprint(F.col("url"), F.col("site_page"), F.col("id")))


def clean_rows(spark: SparkSession, base: str, *needed: str) -> DataFrame:
    """The clean layer's rows without the load time, or only the ``needed`` columns of them.

    Other columns are left out before the latest scrapes are found, as that
    step packs whole rows; so article bodies are read only for jobs on text.
    """
    raw = records(spark, base)
    if needed:
        raw = raw.select(*[c for c in raw.columns if c in (*needed, "url", "scraped_at")])
    return clean_articles(latest_scrapes(raw)).select(*(needed or CLEAN_COLUMNS))


def publish_date(text: Column) -> Column:
    """A date from ``yyyy-M-d`` text (one or two digit month and day); else null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d"))


def type_violation(type_col: Column) -> Column:
    return F.coalesce(F.lower(trim_unicode(type_col)) != EXPECTED_TYPE, F.lit(True))


def host_of(url: Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``; null without ``://``."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/]*)", 1)))


def flat_text(clean: DataFrame) -> DataFrame:
    """Add ``clean_text``, the article body flattened to one line.

    The chain of regular expressions is a projection of its own, so that the
    last step can test and use its result without running it again.
    """
    return clean.withColumn("__flat", flatten_text(F.col("text"))) \
        .withColumn("clean_text", finish_flat_text(F.col("__flat"))).drop("__flat")


def link_mentions(clean: DataFrame, stamp: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null element of the cleaned ``lawyer_link`` list."""
    return clean.select(
        F.col("id").alias("article_id"), "site_page", "datePublished", "headline", "url",
        stamp.alias("syncstartdatetime"), F.explode("lawyer_link").alias("lawyer_link"), *carry,
    ).where(F.col("lawyer_link").isNotNull()).select(
        *MENTION_BASE, "lawyer_link",
        F.lit("link_html").alias("match_source"), F.lit(1.0).alias("score_ml"),
        F.lit(None).cast("string").alias("persons_ml"), F.lit(None).cast("string").alias("persons_ml_norm"),
        *carry,
    )


def text_mentions(clean: DataFrame, stamp: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per person the role-sentence rules find in the article text."""
    flat = clean if "clean_text" in clean.columns else flat_text(clean)
    narrow = flat.select(*[c for c in flat.columns if c != "text"])
    people = with_rule_people(narrow, "clean_text", "__p")
    return people.select(
        F.col("id").alias("article_id"), "site_page", "datePublished", "headline", "url",
        stamp.alias("syncstartdatetime"), F.explode("__p").alias("__person"), *carry,
    ).select(
        *MENTION_BASE, F.lit(None).cast("string").alias("lawyer_link"),
        F.lit("body_ml").alias("match_source"), confidence(F.col("__person")).alias("score_ml"),
        F.col("__person").alias("persons_ml"), name_key(F.col("__person")).alias("persons_ml_norm"),
        *carry,
    )


def mentions(clean: DataFrame, stamp: Column, carry: tuple[str, ...] = (), links: DataFrame | None = None) -> DataFrame:
    """Link rows and text rows stacked.

    ``carry`` names extra columns of ``clean`` passed through to every row.
    ``links`` may give the same articles without their texts.
    """
    return union_same_schema(link_mentions(clean if links is None else links, stamp, carry),
                             text_mentions(clean, stamp, carry))


# ---------------------------------------------------------------- layer jobs

def news_raw(spark: SparkSession, base: str, out: str | None = None,
             stamp: RunStamp | None = None) -> DataFrame:
    """Write the raw layer; return it."""
    out = out or scratch_path(spark, "news_raw")
    stamp = stamp or RunStamp()
    raw = drop_empty_array_columns(records(spark, base).select(*RAW_COLUMNS))
    raw.withColumn("syncstartdatetime", stamp.column()).write.parquet(f"{out}/raw")
    return spark.read.parquet(f"{out}/raw")


def news_clean(spark: SparkSession, base: str, out: str | None = None,
               stamp: RunStamp | None = None) -> DataFrame:
    """Write the clean layer (latest scrape per raw url, decoded); return it."""
    out = out or scratch_path(spark, "news_clean")
    stamp = stamp or RunStamp()
    clean_rows(spark, base).withColumn("syncstartdatetime", stamp.column()) \
        .write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def news_mentions(spark: SparkSession, base: str, out: str | None = None,
                  stamp: RunStamp | None = None) -> DataFrame:
    """Write the mention line table; return it."""
    out = out or scratch_path(spark, "news_mentions")
    stamp = stamp or RunStamp()
    mentions(clean_rows(spark, base), stamp.column(), links=clean_rows(spark, base, *LINK_COLUMNS)).write.parquet(f"{out}/mentions")
    return spark.read.parquet(f"{out}/mentions")


def news_type_check(spark: SparkSession, base: str) -> DataFrame:
    """Count records whose type is not ``deal brief``; warn when any is found."""
    result = records(spark, base).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(type_violation(F.col("type"))).alias("violations"),
    ).select("rows", "violations", (F.col("violations") == 0).alias("passed"))
    row = result.first()
    if not row["passed"]:
        warnings.warn(f"{row['violations']} of {row['rows']} news records are not deal briefs; "
                      "check the site's API", stacklevel=2)
    return result


def news_layers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Entry job: write clean, raw and mention layers with one load time; return row counts.

    The clean layer is written first and the mentions are built from the
    written table, so decoding runs once.
    """
    out = out or scratch_path(spark, "news_layers")
    stamp = RunStamp()
    news_type_check(spark, base)
    clean = news_clean(spark, base, f"{out}/c", stamp)
    news_raw(spark, base, f"{out}/r", stamp)
    mentions(clean.drop("syncstartdatetime"), stamp.column()).write.parquet(f"{out}/mentions")
    parts = [("clean", f"{out}/c/clean"), ("raw", f"{out}/r/raw"), ("mentions", f"{out}/mentions")]
    result = None
    for name, path in parts:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), "rows")
        result = part if result is None else result.unionByName(part)
    return result


# ---------------------------------------------------------------- reports on the clean layer

def news_publish_dates(spark: SparkSession, base: str) -> DataFrame:
    """Publication date parsed from each clean article's ``datePublished`` text."""
    clean = clean_rows(spark, base, "url", "datePublished")
    published = publish_date(F.col("datePublished"))
    return clean.select("url", "datePublished", published.alias("published"),
                        published.isNotNull().alias("parsed"))


def article_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Short ids shared by two or more distinct cleaned urls.

    (id, url) pairs are made distinct first, so a hot id's urls are
    de-duplicated across many tasks before they are gathered.
    """
    pairs = clean_rows(spark, base, "id", "url").distinct()
    shared = pairs.groupBy(F.col("id").alias("shared")).agg(F.count(F.lit(1)).alias("urls")).where("urls >= 2")
    grouped = pairs.join(shared, F.col("id").eqNullSafe(F.col("shared")), "left_semi").groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.collect_list("url").alias("urls"))
    return grouped.select("id", F.array_sort("urls").alias("urls"), "n")


def news_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per host, data-quality problems of the raw scraped news."""
    raw = records(spark, base)
    counted = ("url", "datePublished", "type")
    mismatch = (F.col("lawyer_names").isNotNull() & F.col("lawyer_link").isNotNull()
                & (F.size("lawyer_names") != F.size("lawyer_link")))
    digest = F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)
    per_row = raw.groupBy(digest.alias("row"), *counted, F.col("text").isNull().alias("no_text"),
                          mismatch.alias("mismatch")).agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    with_host = per_row.withColumn("host", host_of(F.col("url")))
    bad_date = publish_date(clean_string(F.col("datePublished"))).isNull()
    return with_host.groupBy("host").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        F.countDistinct("url").alias("urls"),
        weighted(F.col("no_text")).alias("null_text"),
        weighted(bad_date).alias("bad_date"),
        weighted(type_violation(F.col("type"))).alias("bad_type"),
        weighted(F.col("mismatch")).alias("list_mismatch"),
    )


def deals_by_firm_month(spark: SparkSession, base: str) -> DataFrame:
    """Published deal briefs per host and month, and how many link a lawyer."""
    clean = clean_rows(spark, base, "url", "type", "datePublished", "lawyer_link")
    month = F.trunc(publish_date(F.col("datePublished")), "month")
    briefs = clean.where(~type_violation(F.col("type")))
    with_link = F.exists("lawyer_link", lambda x: x.isNotNull())
    return briefs.groupBy(host_of(F.col("url")).alias("host"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("briefs"), F.count_if(with_link).alias("with_people"))


def people_per_capability(spark: SparkSession, base: str) -> DataFrame:
    """Articles and distinct linked lawyers per cleaned practice area."""
    clean = clean_rows(spark, base, "url", "capabilities", "lawyer_link")
    caps = clean.select("url", F.explode(F.array_distinct("capabilities")).alias("capability"),
                        "lawyer_link").where(F.col("capability").isNotNull())
    articles = caps.groupBy("capability").agg(F.countDistinct("url").alias("articles"))
    lawyers = (caps.select("capability", F.explode("lawyer_link").alias("link"))
               .where(F.col("link").isNotNull())
               .groupBy("capability").agg(F.countDistinct("link").alias("lawyers")))
    return articles.join(lawyers, "capability", "left").select(
        "capability", "articles", F.coalesce("lawyers", F.lit(0)).cast("long").alias("lawyers"))


def news_mention_rows(spark: SparkSession, base: str) -> DataFrame:
    """The mention line table computed in memory with one load time."""
    return mentions(clean_rows(spark, base), RunStamp().column(), links=clean_rows(spark, base, *LINK_COLUMNS))


def mentions_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Mentions and distinct people per publication month and mention source."""
    m = news_mention_rows(spark, base).withColumn(
        "month", F.trunc(publish_date(F.col("datePublished")), "month"))
    person = F.when(F.col("match_source") == "body_ml", F.col("persons_ml_norm")).otherwise(F.col("lawyer_link"))
    return m.groupBy("month", "match_source").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct(person).alias("people"))


def approx_distinct_people_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct people named in article text per publication month (HLL sketch)."""
    m = news_mention_rows(spark, base).where(F.col("match_source") == "body_ml").withColumn(
        "month", F.trunc(publish_date(F.col("datePublished")), "month"))
    key = F.when(F.col("persons_ml_norm") != "", F.col("persons_ml_norm"))
    return m.groupBy("month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(key, 14)), F.lit(0)).cast("long").alias("people"))


def mention_profile_match(spark: SparkSession, base: str) -> DataFrame:
    """Link mentions joined to the profile header on url, keeping unmatched links."""
    links = link_mentions(clean_rows(spark, base, *LINK_COLUMNS), F.lit(None).cast("timestamp_ntz"))
    header = current_headers(well_formed(parsed_lines(spark, base))).where(F.col("url").isNotNull()).select(
        F.col("url").alias("__purl"), F.col("id").alias("profile_id"), "name", "position")
    joined = links.join(header, links["lawyer_link"] == header["__purl"], "left")
    return joined.select("article_id", "url", "lawyer_link", "profile_id", "name", "position")


def lawyer_deal_counts(spark: SparkSession, base: str) -> DataFrame:
    """Linked lawyers ranked by the number of distinct articles linking to them."""
    links = link_mentions(clean_rows(spark, base, *LINK_COLUMNS), F.lit(None).cast("timestamp_ntz")).withColumn(
        "published", publish_date(F.col("datePublished")))
    per_article = links.groupBy("lawyer_link", "url").agg(F.min("published").alias("first"), F.max("published").alias("last"))
    counts = per_article.groupBy("lawyer_link").agg(
        F.count(F.lit(1)).alias("articles"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    ranked = number_rows(counts, [], [F.desc("articles"), F.asc("lawyer_link")], out="link_rank")
    return ranked.select("lawyer_link", "articles", "first_seen", "last_seen", "link_rank")


# ---------------------------------------------------------------- text and people

def article_flat_text(spark: SparkSession, base: str) -> DataFrame:
    """Each clean article's body flattened to one line."""
    return flat_text(clean_rows(spark, base, "url", "id", "text")).select("url", "id", "clean_text")


def role_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Sentences of each flattened article that mention a professional role."""
    flat = article_flat_text(spark, base)
    exploded = flat.select("url", F.posexplode(sentences(F.col("clean_text"))).alias("pos", "sentence"))
    return exploded.where(is_role_sentence(F.col("sentence"))).select(
        "url", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence")


def nickname_mentions(spark: SparkSession, base: str) -> DataFrame:
    """``First (Nick) Last`` matches in role sentences with canonical spelling and aliases."""
    rs = role_sentences(spark, base)
    return rs.select("url", "sentence_no", F.posexplode(nickname_matches(F.col("sentence"))).alias("p", "m")).select(
        "url", "sentence_no", (F.col("p") + 1).cast("int").alias("match_no"),
        "m.canonical", "m.alias", "m.first_last")


def initials_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Initials-plus-surname matches in role sentences, minus company acronyms."""
    rs = role_sentences(spark, base)
    return rs.select("url", "sentence_no", F.posexplode(initials_matches(F.col("sentence"))).alias("p", "m")).where(
        F.col("m.kept")).select("url", "sentence_no", (F.col("p") + 1).cast("int").alias("match_no"),
                                F.col("m.name").alias("name"))


def article_people_rules(spark: SparkSession, base: str) -> DataFrame:
    """Distinct people per article from the role-sentence rules, with confidence."""
    flat = article_flat_text(spark, base)
    people = with_rule_people(flat, "clean_text", "__p")
    return people.select("url", F.posexplode("__p").alias("p", "person")).select(
        "url", (F.col("p") + 1).cast("int").alias("person_no"),
        "person", confidence(F.col("person")).alias("confidence"))


def people_above_confidence(spark: SparkSession, base: str, min_conf: float = 0.0) -> DataFrame:
    """Aligned lists of each article's people and confidences, at or above ``min_conf``."""
    flat = with_rule_people(article_flat_text(spark, base), "clean_text", "__r")
    people = F.coalesce(F.col("__r"), F.array().cast("array<string>"))
    if min_conf > 0:
        people = F.filter(people, lambda p: confidence(p) >= F.lit(min_conf))
    staged = flat.select("url", "id", people.alias("persons_ml"))
    return staged.withColumn("score_ml", F.transform("persons_ml", confidence))


def person_name_keys(spark: SparkSession, base: str) -> DataFrame:
    """Matching keys for every distinct name listed with an article."""
    names = clean_rows(spark, base, "lawyer_names").select(F.explode("lawyer_names").alias("name")) \
        .where(F.col("name").isNotNull()).distinct()
    return names.select("name", name_key(F.col("name")).alias("key"))


def role_near_mention(spark: SparkSession, base: str, radius: int = 120) -> DataFrame:
    """Whether a role word appears within ``radius`` characters of each listed name."""
    flat = flat_text(clean_rows(spark, base, "url", "text", "lawyer_names"))
    pairs = flat.select("url", "clean_text", F.explode(
        F.array_distinct(F.filter("lawyer_names", lambda x: x.isNotNull()))).alias("name"))
    # never null, or Spark would flatten every text a second time beforehand to drop the null ones
    pos = F.coalesce(F.expr("instr(clean_text, name)"), F.lit(0)) - 1
    located = pairs.withColumn("pos", pos.cast("int")).where(F.col("pos") >= 0)
    seg = F.expr(f"substring(clean_text, greatest(pos - {radius}, 0) + 1, "
                 f"pos + length(name) + {radius} - greatest(pos - {radius}, 0))")
    return located.select("url", "name", "pos", seg.rlike(ROLE_PATTERN).alias("near_role"))



# ---------------------------------------------------------------- incremental clean layer

def apply_news_batch(spark: SparkSession, batch: DataFrame, target: str, commit: int, schema) -> None:
    """Merge scraped rows into the clean table at ``target`` as change set ``commit``.

    A row replaces its raw url's current row only when its scrape is later;
    equal scrapes are interchangeable, so re-applying rows is a no-op.
    """
    latest = latest_scrapes(batch)
    current = commits.read_current(spark, target, ["raw_url"], schema,
                                   only=latest.select(F.col("url").alias("raw_url"))).select(
        F.col("raw_url").alias("__url"), F.col("scraped_at").alias("__seen"))
    newer = latest.join(current, latest["url"] == current["__url"], "left").where(
        F.col("__seen").isNull() | (F.col("scraped_at") > F.col("__seen"))).drop("__url", "__seen")
    changes = clean_articles(newer.withColumn("raw_url", F.col("url")), keep=("raw_url",)).select(
        "raw_url", *CLEAN_COLUMNS)
    mark = batch.agg(F.max("scraped_at").alias("mark"))
    commits.write_commit(spark, target, commit, changes, mark, keys=["raw_url"])


def upsert_news(spark: SparkSession, news: DataFrame, target: str, until=None) -> None:
    """One restartable run: apply rows scraped at or after the committed high-water mark."""
    mark_schema = StructType([StructField("mark", TimestampType())])
    last = commits.read_log(spark, target, mark_schema).agg(F.max("mark")).first()[0]
    batch = news if last is None else news.where(F.col("scraped_at") >= F.lit(last))
    if until is not None:
        batch = batch.where(F.col("scraped_at") <= F.lit(until))
    if batch.limit(1).count() == 0:
        return
    apply_news_batch(spark, batch, target, commits.next_commit(spark, target), _upsert_schema(news))


def _upsert_schema(news: DataFrame):
    return clean_articles(latest_scrapes(news)).select(F.col("url").alias("raw_url"), *CLEAN_COLUMNS).schema


def read_clean_upsert(spark: SparkSession, target: str, schema) -> DataFrame:
    return commits.read_current(spark, target, ["raw_url"], schema).select(*CLEAN_COLUMNS)


def news_clean_upsert(spark: SparkSession, base: str, target: str | None = None, runs: int = 3) -> DataFrame:
    """Bring the incremental clean layer up to date in ``runs`` runs cut by scrape time."""
    target = target or scratch_path(spark, "news_clean_upsert")
    news = records(spark, base)
    if runs > 1:
        probs = [i / runs for i in range(1, runs)]
        cuts = news.select(F.percentile_approx(F.unix_micros("scraped_at"), probs, 10_000)).first()[0]
        for cut in cuts:
            until = news.select(F.timestamp_micros(F.lit(cut))).first()[0]
            upsert_news(spark, news, target, until)
    upsert_news(spark, news, target)
    return read_clean_upsert(spark, target, _upsert_schema(news))


def person_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Group name spellings and profile links that refer to the same lawyer.

    Nodes are ``name:<key>`` (the name's matching key) and ``link:<url>``;
    each article whose name and link lists have equal length joins the
    name and link at the same position. A node's cluster is the smallest
    node text of its connected component; size counts its nodes.
    """
    clean = clean_rows(spark, base, "lawyer_names", "lawyer_link").where(
        F.size("lawyer_names") == F.size("lawyer_link"))
    pairs = clean.select(F.explode(F.arrays_zip("lawyer_names", "lawyer_link")).alias("p")).select(
        F.col("p.lawyer_names").alias("name"), F.col("p.lawyer_link").alias("link"))
    keyed = pairs.where(F.col("link").isNotNull()).withColumn("key", name_key(F.col("name")))
    edges = keyed.where(F.col("key").isNotNull() & (F.col("key") != "")).select(
        F.concat(F.lit("name:"), "key").alias("src"), F.concat(F.lit("link:"), "link").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select("node", "cluster", "size")
