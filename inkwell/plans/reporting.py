"""Sentiment reports, as (spark, folder of landed tables) functions and as one job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators import reports as rp
from inkwell.operators.articles import first_seen_articles
from inkwell.operators.warehouse import person_names
from inkwell.plans.scoring import ScoredTables, scored_tables
from inkwell.sources import search_pages as sp
from inkwell.sources.tables import Tables


def overall_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, scored facts and mean headline sentiment over all facts."""
    return rp.overall_sentiment(scored_tables(spark, folder).scores)


def _mentions(spark: SparkSession, folder: str, s: ScoredTables) -> DataFrame:
    return rp.state_mentions(s.subject_others, Tables(spark, folder).regions)


def sentiment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: mean headline sentiment per state named as a location keyword."""
    s = scored_tables(spark, folder)
    return rp.sentiment_by_state(_mentions(spark, folder, s), s.scores)


def count_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct states that at least one article names as a location."""
    s = scored_tables(spark, folder)
    return rp.count_regions(_mentions(spark, folder, s))


def sentiment_by_desk(spark: SparkSession, folder: str) -> DataFrame:
    """Mean headline sentiment per news desk over article-state mention rows (desks with at least 25)."""
    s = scored_tables(spark, folder)
    return rp.sentiment_by_desk(_mentions(spark, folder, s), s.facts, Tables(spark, folder).news_desks)


def extreme_desks(spark: SparkSession, folder: str) -> DataFrame:
    """The five most positive and five most negative desks by mean headline sentiment."""
    return rp.extreme_desks(sentiment_by_desk(spark, folder))


def _article_people(spark: SparkSession, folder: str) -> DataFrame:
    """full_name of every person that an article names; needs no fact ids."""
    pages = Tables(spark, folder).search_pages
    return person_names(first_seen_articles(sp.usable_documents(pages, sp.article_fields("keywords"), print_keys=False)))


def most_mentioned_people(spark: SparkSession, folder: str) -> DataFrame:
    """The ten people most often named in article keywords, ranked."""
    return rp.top_names(_article_people(spark, folder))


def sentiment_by_top_people(spark: SparkSession, folder: str) -> DataFrame:
    """Mean headline sentiment of the articles naming each of the ten most mentioned people."""
    s = scored_tables(spark, folder)
    return rp.sentiment_by_top_people(s.subject_people, s.scores)


def state_map_data(spark: SparkSession, folder: str) -> DataFrame:
    """State sentiment with region attributes for the map (Puerto Rico, Alaska and Hawaii left out)."""
    return rp.state_map_data(sentiment_by_state(spark, folder), Tables(spark, folder).regions)


def sentiment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, scored facts and mean headline sentiment per publication year."""
    return rp.sentiment_by_year(scored_tables(spark, folder).facts)


def newest_articles_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty latest-published facts with their headline and desk name."""
    s = scored_tables(spark, folder)
    return rp.newest_articles(s.facts, s.article_text, Tables(spark, folder).news_desks)


def location_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How each stored location keyword resolves to a region name (or does not)."""
    return rp.location_name_matches(scored_tables(spark, folder).subject_others, Tables(spark, folder).regions)


def score_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of headline scores per mentioned state."""
    s = scored_tables(spark, folder)
    return rp.score_quantiles_by_state(_mentions(spark, folder, s), s.scores)


def state_sentiment_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Whether headlines of articles about a state differ in sentiment from all others, per state."""
    s = scored_tables(spark, folder)
    return rp.state_sentiment_difference(_mentions(spark, folder, s), s.scores)


def approx_top_people(spark: SparkSession, folder: str, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """Ten most mentioned people with estimated counts, from a sketch that tracks up to ``tracked`` names."""
    names = _article_people(spark, folder).where("full_name IS NOT NULL")
    top = names.agg(F.call_function("approx_top_k", F.col("full_name"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top").alias("full_name", "n")).select("full_name", F.col("n").cast("double").alias("approx_count"))


def all_reports(s: ScoredTables, regions: DataFrame, desks: DataFrame) -> dict[str, DataFrame]:
    """Every report of the reporting job, from one set of scored tables."""
    mentions = rp.state_mentions(s.subject_others, regions)
    by_state = rp.sentiment_by_state(mentions, s.scores)
    by_desk = rp.sentiment_by_desk(mentions, s.facts, desks)
    return {
        "overall_sentiment": rp.overall_sentiment(s.scores),
        "sentiment_by_state": by_state,
        "count_regions": rp.count_regions(mentions),
        "state_map_data": rp.state_map_data(by_state, regions),
        "sentiment_by_desk": by_desk,
        "extreme_desks": rp.extreme_desks(by_desk),
        "most_mentioned_people": rp.most_mentioned_people(s.subject_people),
        "sentiment_by_top_people": rp.sentiment_by_top_people(s.subject_people, s.scores),
        "sentiment_by_year": rp.sentiment_by_year(s.facts),
    }


def report_rows(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one long table: report, item, rows (a count) and mean_score."""
    shapes = {
        "overall_sentiment": (F.lit("all"), "facts"),
        "sentiment_by_state": (F.col("state"), "mentions"),
        "count_regions": (F.lit("regions"), "regions"),
        "state_map_data": (F.col("state"), "mentions"),
        "sentiment_by_desk": (F.col("news_desk"), "mention_rows"),
        "extreme_desks": (F.concat_ws(":", "direction", "rank", "news_desk"), None),
        "most_mentioned_people": (F.col("full_name"), "article_count"),
        "sentiment_by_top_people": (F.col("full_name"), "article_count"),
        "sentiment_by_year": (F.col("publication_year").cast("string"), "facts"),
    }
    parts = []
    for name, df in reports.items():
        item, count_col = shapes[name]
        mean = F.col("mean_score") if "mean_score" in df.columns else F.lit(None).cast("double")
        count = F.col(count_col).cast("long") if count_col else F.lit(None).cast("long")
        parts.append(df.select(F.lit(name).alias("report"), item.cast("string").alias("item"), count.alias("rows"), mean.cast("double").alias("mean_score")))
    return reduce(DataFrame.unionByName, parts)


def write_reports(reports: dict[str, DataFrame], path: str) -> None:
    """Write each report as a Parquet folder under ``path``."""
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def sentiment_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and mean headline sentiment per section name."""
    return rp.sentiment_by_section(scored_tables(spark, folder).facts, Tables(spark, folder).section_names)


def distinctive_subjects_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ten subjects per state that its articles carry most often beyond their overall frequency."""
    s = scored_tables(spark, folder)
    return rp.distinctive_subjects(_mentions(spark, folder, s), s.subject_others, s.article_ids.count())


def state_sentiment_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Whether headlines of articles about a state have become more positive or more negative over the years."""
    s = scored_tables(spark, folder)
    return rp.state_sentiment_trends(_mentions(spark, folder, s), s.facts)


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles, active period, main news desk and mean headline sentiment of every byline author."""
    s = scored_tables(spark, folder)
    return rp.author_profiles(s.authors, s.facts, Tables(spark, folder).news_desks)


def model_scores_by_lexicon_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scores that the headline model gave landed articles, per lexicon score of the same headlines."""
    s = scored_tables(spark, folder)
    headlines = s.article_text.select("fact_id", "headline").join(s.scores, "fact_id")
    return rp.scores_by_lexicon_score(headlines, Tables(spark, folder).lexicon)
