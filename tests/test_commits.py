"""Tables kept current by change sets: late files, bucketed merges, and folding. All profiles and articles are made up."""

from __future__ import annotations

import datetime as dt
import json
import re
from gleaner.streaming import news

SCHEMA = "id string, n long"
LINES = "source_file string, line_no long, payload string"
NEWS = ("headline string, datePublished string, type string, url string, text string, lawyer_names array<string>, "
        "lawyer_link array<string>, capabilities array<string>, scraped_at timestamp")


def profile(file, name):
    return (file, 1, json.dumps({"id": "/people/ana", "url": "/u", "name": name, "updated_at": "2024-07-01T00:00:00Z"}))


def test_compacted_news_tables_read_the_same(spark, out_dir):
    """Stream three scrapes one by one, fold after the second, and stream on."""
    def scrape(url, text, day, links):
        return ("h", "2024-07-01", "Deal Brief", url, text, ["Ana Vidal"], links, None, dt.datetime(2024, 7, day))

    landing = f"{out_dir}/landing"
    waves = [[scrape("https://x.test/a", "Partner Ana (A.V.) Vidal led.", 1, ["/p/a", "/p/b"]), scrape("https://x.test/b", "None.", 1, ["/p/b"])],
             [scrape("https://x.test/a", "Nobody is named.", 2, [])], [scrape("https://x.test/b", "None.", 3, ["/p/c"])]]
    seen = []
    for k, wave in enumerate(waves):
        spark.createDataFrame(wave, NEWS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(NEWS).parquet(landing)
        news.start_news_dedup(stream, f"{out_dir}/dedup", f"{out_dir}/c1").awaitTermination()
        news.start_news_mentions(stream, f"{out_dir}/mentions", f"{out_dir}/c2").awaitTermination()
        schema = spark.createDataFrame([], NEWS).schema

        def tables():
            return [sorted(map(str, frame.collect())) for frame in (
                news.read_news_dedup(spark, f"{out_dir}/dedup", schema), news.read_news_mentions(spark, f"{out_dir}/mentions"))]

        before = tables()
        if k == 1:
            assert news.compact_news_dedup(spark, f"{out_dir}/dedup", schema) == 2
            assert news.compact_news_mentions(spark, f"{out_dir}/mentions") == 2
        assert tables() == before
        links = news.read_news_mentions(spark, f"{out_dir}/mentions").where("match_source = 'link_html'")
        seen.append(sorted(r["lawyer_link"] for r in links.collect()))
    assert seen == [["/p/a", "/p/b", "/p/b"], ["/p/b"], ["/p/c"]]
