"""Sentiment reports over the scored warehouse tables.

Inputs are the warehouse tables (or the same rows built on the fly):
``facts`` with ``headline_sentiment_score``, ``subject_others``,
``subject_people``, the desk seed and the regions table. Each report is one
lazy plan; grouping keys with many rows (a popular state or desk) are handled
by partial aggregation, and only fixed-size tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions import full_name, title_case
from inkwell.operators.lexicon import with_lexicon_score

SCORE = "headline_sentiment_score"
LOCATION_SUBJECT_ID = 3
TOPIC_SUBJECT_ID = 4
TOP_SUBJECTS = 10
MIN_DESK_ROWS = 25
TOP_PEOPLE = 10
EXTREME_DESKS = 5
PREVIEW_ROWS = 20
#: Slopes and errors closer to 0 than this are rounding noise.
TREND_NOISE = 1e-9
OFF_MAP = ["Puerto Rico", "Alaska", "Hawaii"]


def state_mentions(subject_others: DataFrame, regions: DataFrame, case_insensitive: bool = False) -> DataFrame:
    """(fact_id, state): location keywords whose title-cased value is exactly a region name.

    Exact matching leaves 'District Of Columbia' unmatched against a name
    spelled with 'of'; ``case_insensitive`` compares lower-cased names instead
    and reports the region's own spelling.
    """
    names = regions.select(F.col("region_name").alias("state")).distinct()
    locations = subject_others.where(F.col("subject_id") == LOCATION_SUBJECT_ID).select(
        "fact_id", title_case(F.col("subject")).alias("_title")
    )
    if case_insensitive:
        cond = F.lower(locations["_title"]) == F.lower(names["state"])
    else:
        cond = locations["_title"] == names["state"]
    return locations.join(names, cond, "inner").select("fact_id", "state")


def fact_scores(facts: DataFrame) -> DataFrame:
    """fact_id and headline score columns."""
    return facts.select("fact_id", F.col(SCORE).cast("double").alias(SCORE))


def sentiment_by_state(mentions: DataFrame, facts: DataFrame) -> DataFrame:
    """Mention rows and mean score per state, ordered by state."""
    scored = mentions.join(fact_scores(facts), "fact_id", "left")
    return (
        scored.groupBy("state")
        .agg(F.count(F.lit(1)).alias("mentions"), F.avg(SCORE).alias("mean_score"))
        .orderBy("state")
    )


def count_regions(mentions: DataFrame) -> DataFrame:
    """Number of distinct mentioned states."""
    return mentions.agg(F.count_distinct("state").alias("regions"))


def sentiment_by_desk(
    mentions: DataFrame,
    facts: DataFrame,
    desks: DataFrame,
    min_rows: int = MIN_DESK_ROWS,
    distinct_articles: bool = False,
) -> DataFrame:
    """Mean score per desk over article-state mention rows, for desks with at least ``min_rows``.

    By default an article counts once per state it names (and articles naming
    no state do not count); ``distinct_articles`` counts each mentioned article once.
    """
    if distinct_articles:
        mentions = mentions.select("fact_id").distinct()
    rows = mentions.join(facts.select("fact_id", "news_desk_id", F.col(SCORE).cast("double").alias(SCORE)), "fact_id")
    per_desk = (
        rows.where(F.col("news_desk_id").isNotNull())
        .groupBy("news_desk_id")
        .agg(F.count(F.lit(1)).alias("mention_rows"), F.avg(SCORE).alias("mean_score"))
        .where(F.col("mention_rows") >= min_rows)
    )
    names = desks.select(F.col("news_desk_id").cast("int").alias("news_desk_id"), "news_desk")
    return per_desk.join(names, "news_desk_id").select("news_desk", "mention_rows", "mean_score")


def extreme_desks(desk_means: DataFrame, k: int = EXTREME_DESKS) -> DataFrame:
    """The ``k`` highest and ``k`` lowest desk means (null means left out), ranked 1..k."""
    known = desk_means.where(F.col("mean_score").isNotNull()).select("news_desk", "mean_score")
    pos = known.orderBy(F.col("mean_score").desc(), F.col("news_desk").asc()).limit(k)
    neg = known.orderBy(F.col("mean_score").asc(), F.col("news_desk").asc()).limit(k)

    def ranked(df: DataFrame, direction: str, ascending: bool) -> DataFrame:
        order = F.col("mean_score").asc() if ascending else F.col("mean_score").desc()
        w = Window.orderBy(order, F.col("news_desk").asc())
        return df.select(
            F.lit(direction).alias("direction"), F.row_number().over(w).alias("rank"), "news_desk", "mean_score"
        )

    return ranked(pos, "positive", False).unionByName(ranked(neg, "negative", True))


def people_names(people: DataFrame) -> DataFrame:
    """fact_id and full name of each row of the people or author table."""
    return people.select(
        "fact_id", full_name(F.col("first_name"), F.col("middle"), F.col("last_name"), F.col("qualifier")).alias("full_name")
    )


def most_mentioned_people(subject_people: DataFrame, k: int = TOP_PEOPLE) -> DataFrame:
    """The ``k`` most frequent full names (ties by name), ranked 1..k."""
    return top_names(people_names(subject_people), k)


def top_names(names: DataFrame, k: int = TOP_PEOPLE) -> DataFrame:
    """The ``k`` most frequent values of ``full_name``, ranked 1..k, ties by name."""
    counts = names.groupBy("full_name").agg(F.count(F.lit(1)).alias("article_count"))
    top = counts.orderBy(F.col("article_count").desc(), F.col("full_name").asc()).limit(k)
    w = Window.orderBy(F.col("article_count").desc(), F.col("full_name").asc())
    return top.select(F.row_number().over(w).alias("rank"), "full_name", "article_count")


def sentiment_by_top_people(subject_people: DataFrame, facts: DataFrame, k: int = TOP_PEOPLE) -> DataFrame:
    """Mean score over the people rows of each of the top names, ranked by mean."""
    top = most_mentioned_people(subject_people, k).select("full_name", "article_count")
    rows = people_names(subject_people).join(F.broadcast(top), "full_name").join(fact_scores(facts), "fact_id", "left")
    means = rows.groupBy("full_name", "article_count").agg(F.avg(SCORE).alias("mean_score"))
    w = Window.orderBy(F.col("mean_score").desc_nulls_last(), F.col("full_name").asc())
    return means.select(F.row_number().over(w).alias("rank"), "full_name", "article_count", "mean_score")


def state_map_data(by_state: DataFrame, regions: DataFrame) -> DataFrame:
    """State means joined to region attributes, without the off-map regions."""
    attrs = regions.select(F.col("region_name").alias("state"), "postal_code", "region_fips", "division", "land_area_km2")
    return (
        by_state.where(~F.col("state").isin(*OFF_MAP))
        .join(attrs, "state")
        .select("state", "mentions", "mean_score", "postal_code", "region_fips", "division", "land_area_km2")
    )


def state_sentiment_difference(mentions: DataFrame, facts: DataFrame) -> DataFrame:
    """Welch's t value per state: scored articles that mention it against all other scored articles.

    Sums are exact, in billionths of a score, so the others' sums are the totals less the state's.
    """
    units = F.round(F.col(SCORE) * 1e9).cast("decimal(10,0)")
    scored = fact_scores(facts).where(F.col(SCORE).isNotNull()).select("fact_id", units.alias("_u"))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("_u").alias("s"), F.sum(F.col("_u") * F.col("_u")).alias("q")]
    total = scored.agg(*sums).first()
    own = mentions.select("fact_id", "state").distinct().join(scored, "fact_id").groupBy("state").agg(*sums)
    others = own.withColumns({f"other_{c}": F.lit(total[c]) - F.col(c) for c in ("n", "s", "q")})

    def error(n: Column, s: Column, q: Column) -> Column:
        """Variance of a group's mean; null for fewer than two articles."""
        squares = (n.cast("decimal(12,0)") * q - s * s).cast("double") / 1e18
        return F.when(n > 1, squares / (n.cast("double") * n * (n - 1)))

    columns = ["n", "s", "q"]
    errors = error(*map(F.col, columns)) + error(*[F.col(f"other_{c}") for c in columns])
    mean, other_mean = (F.try_divide(F.col(f"{p}s").cast("double"), F.col(f"{p}n")) / 1e9 for p in ("", "other_"))
    return others.select(
        "state",
        F.col("n").alias("articles"),
        mean.alias("mean_score"),
        F.col("other_n").alias("other_articles"),
        other_mean.alias("other_mean"),
        F.when(errors > 0, (mean - other_mean) / F.sqrt(errors)).alias("t_value"),
    )


def state_sentiment_trends(mentions: DataFrame, facts: DataFrame) -> DataFrame:
    """Least-squares slope of score over publication year per state, with its standard error.

    An article counts once per state. Articles are summed up per state and year
    first; squared differences from the line are those within a year plus those
    of the year's mean, so nothing cancels out and one pass over the facts is enough.
    """
    points = facts.select("fact_id", F.year("publication_date").alias("_year"), F.col(SCORE).cast("double").alias("_score")).dropna()
    of_state = Window.partitionBy("state")
    x, y, n = F.col("_year") - F.col("_mean_year"), F.col("_mean") - F.col("_mean_score"), F.col("_n")
    years = (
        mentions.select("fact_id", "state")
        .distinct()
        .join(points, "fact_id")
        .groupBy("state", "_year")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("_score").alias("_mean"), F.var_pop("_score").alias("_variance"))
        .withColumn("_articles", F.sum("_n").over(of_state))
        .withColumn("_mean_year", F.sum(n * F.col("_year")).over(of_state) / F.col("_articles"))
        .withColumn("_mean_score", F.sum(n * F.col("_mean")).over(of_state) / F.col("_articles"))
        .withColumn("_spread", F.sum(n * x * x).over(of_state))
        .withColumn("_slope", F.try_divide(F.sum(n * x * y).over(of_state), F.col("_spread")))
    )
    off_line = y - F.col("_slope") * x
    fitted = years.groupBy("state", F.col("_articles").alias("articles"), "_spread", "_slope").agg(
        F.min("_year").alias("first_year"),
        F.max("_year").alias("last_year"),
        F.sum(n * (F.col("_variance") + off_line * off_line)).alias("_squares"),
    )
    error = F.when(F.col("articles") > 2, F.sqrt(F.try_divide(F.try_divide("_squares", F.col("articles") - 2), F.col("_spread"))))

    def without_noise(value: Column) -> Column:
        return F.when(F.abs(value) < TREND_NOISE, F.lit(0.0)).otherwise(value)

    return fitted.select(
        "state", "articles", "first_year", "last_year",
        without_noise(F.col("_slope")).alias("slope_per_year"), without_noise(error).alias("standard_error"),
    )


def author_profiles(authors: DataFrame, facts: DataFrame, desks: DataFrame) -> DataFrame:
    """Articles, active period, most frequent desk (ties by lowest id) and mean score per byline name.

    An article counts once for a name, however often its byline lists it.
    """
    per_desk = (
        people_names(authors)
        .distinct()
        .join(facts.select("fact_id", "publication_date", "news_desk_id", F.col(SCORE).cast("double").alias("_score")), "fact_id")
        .groupBy("full_name", "news_desk_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("publication_date").alias("_first"),
            F.max("publication_date").alias("_last"),
            F.count("_score").alias("_scored"),
            F.sum("_score").alias("_sum"),
        )
    )
    desk = F.when(F.col("news_desk_id").isNotNull(), F.struct("_n", (-F.col("news_desk_id")).alias("minus_id")))
    profiles = per_desk.groupBy("full_name").agg(
        F.sum("_n").alias("articles"),
        F.min("_first").alias("first_published"),
        F.max("_last").alias("last_published"),
        (-F.max(desk)["minus_id"]).alias("_desk"),
        F.sum("_scored").alias("scored_articles"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean_score"),
    )
    names = desks.select(F.col("news_desk_id").cast("int").alias("_desk"), F.col("news_desk").alias("main_desk"))
    return profiles.join(names, "_desk", "left").select(
        "full_name", "articles", "first_published", "last_published", "main_desk", "scored_articles", "mean_score"
    )


def scores_by_lexicon_score(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Model scores of the headlines at each lexicon score; ``headlines`` has fact_id, headline and the model's score."""
    known = headlines.select("fact_id", "headline", F.col(SCORE).cast("double").alias(SCORE)).dropna()
    return (
        with_lexicon_score(known, lexicon, "headline")
        .groupBy("lexicon_score")
        .agg(F.count(F.lit(1)).alias("articles"), F.avg(SCORE).alias("mean_score"), F.count_if(F.col(SCORE) > 0.5).alias("positive_articles"))
    )


def sentiment_by_year(facts: DataFrame) -> DataFrame:
    """Facts, scored facts and mean score per publication year."""
    return facts.groupBy(F.year("publication_date").alias("publication_year")).agg(
        F.count(F.lit(1)).alias("facts"), F.count(SCORE).alias("scored_facts"), F.avg(SCORE).alias("mean_score")
    )


def overall_sentiment(facts: DataFrame) -> DataFrame:
    """Facts, scored facts and mean score over all facts."""
    return facts.agg(F.count(F.lit(1)).alias("facts"), F.count(SCORE).alias("scored_facts"), F.avg(SCORE).alias("mean_score"))


def newest_articles(facts: DataFrame, texts: DataFrame, desks: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """The ``k`` latest-published facts (ties by fact_id descending) with headline and desk name."""
    order = [F.col("publication_date").desc(), F.col("fact_id").desc()]
    top = facts.where(F.col("publication_date").isNotNull()).select("fact_id", "publication_date", "news_desk_id")
    top = top.orderBy(*order).limit(k)
    names = desks.select(F.col("news_desk_id").cast("int").alias("news_desk_id"), "news_desk")
    heads = texts.select("fact_id", "headline")
    joined = top.join(heads, "fact_id", "left").join(names, "news_desk_id", "left")
    w = Window.orderBy(*order)
    return joined.select(F.row_number().over(w).alias("rank"), "fact_id", "publication_date", "headline", "news_desk")


def location_name_matches(subject_others: DataFrame, regions: DataFrame) -> DataFrame:
    """Each stored location value, its title case, matching region name and mentions."""
    values = (
        subject_others.where(F.col("subject_id") == LOCATION_SUBJECT_ID)
        .groupBy(F.col("subject").alias("stored_value"))
        .agg(F.count(F.lit(1)).alias("mentions"))
        .withColumn("title_cased", title_case(F.col("stored_value")))
    )
    names = regions.select(F.col("region_name").alias("title_cased")).distinct().withColumn(
        "region_name", F.col("title_cased")
    )
    return values.join(names, "title_cased", "left").select("stored_value", "title_cased", "region_name", "mentions")


def score_quantiles_by_state(mentions: DataFrame, facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of scores per state (rank error <= n / accuracy)."""
    scored = mentions.join(fact_scores(facts), "fact_id").where(F.col(SCORE).isNotNull())
    q = F.percentile_approx(SCORE, [0.1, 0.5, 0.9], accuracy)
    return scored.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def sentiment_by_section(facts: DataFrame, sections: DataFrame) -> DataFrame:
    """Facts, scored facts and mean score per section name (facts without a section drop out)."""
    per_section = (
        facts.where(F.col("section_name_id").isNotNull())
        .groupBy("section_name_id")
        .agg(F.count(F.lit(1)).alias("facts"), F.count(SCORE).alias("scored_facts"), F.avg(SCORE).alias("mean_score"))
    )
    names = sections.select(F.col("section_name_id").cast("int").alias("section_name_id"), "section_name")
    return per_section.join(names, "section_name_id").select("section_name", "facts", "scored_facts", "mean_score")


def distinctive_subjects(mentions: DataFrame, subject_others: DataFrame, articles: int, k: int = TOP_SUBJECTS) -> DataFrame:
    """The ``k`` subjects per state that its articles carry most often beyond expectation, ranked 1..k.

    Of ``articles`` in all, s name the state and t carry the subject; s * t / articles
    are expected to do both. The excess is compared in whole numbers, ties by subject.
    Only pairs that occur together are counted.
    """
    states = mentions.select("fact_id", "state").distinct()
    topics = subject_others.where((F.col("subject_id") == TOPIC_SUBJECT_ID) & F.col("subject").isNotNull())
    subjects = topics.select("fact_id", "subject").distinct()
    counted = states.join(subjects, "fact_id").groupBy("state", "subject").agg(F.count(F.lit(1)).alias("articles"))
    of_state = states.groupBy("state").agg(F.count(F.lit(1)).alias("_s"))
    of_subject = subjects.groupBy("subject").agg(F.count(F.lit(1)).alias("_t"))
    wide = "decimal(18,0)"
    expected = F.col("_s").cast(wide) * F.col("_t").cast(wide)
    excess = F.col("articles").cast(wide) * F.lit(articles).cast(wide) - expected
    w = Window.partitionBy("state").orderBy(F.desc("_excess"), "subject")
    ranked = counted.join(of_state, "state").join(of_subject, "subject").withColumn("_excess", excess)
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "state", "rank", "subject", "articles", (expected.cast("double") / F.lit(articles)).alias("expected_articles")
    )
