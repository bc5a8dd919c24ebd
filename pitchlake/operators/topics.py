"""Themes of the press: words that occur together, by latent Dirichlet allocation.

Each article is a mix of a few themes and each theme a mix of words. Spark's
online fit goes over the articles in small random shares, so what it holds at
a time grows with the vocabulary and the number of themes, not with the corpus.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import word_tokens
from pitchlake.operators.press import MIN_WORD_LENGTH

#: Share of the articles that each step of the fit looks at, and the number of steps.
SAMPLED, STEPS = 0.2, 60


def theme_words(articles: DataFrame, stop_words: DataFrame, size: int, least: int = 3, most: float = 0.5) -> list[str]:
    """The ``size`` words in most articles, for rows with an array ``words``.

    Left out are stop words, short ones, and words in fewer than ``least``
    articles or in more than the share ``most``, which tell no theme from another.
    """
    held = articles.select(F.explode(F.array_distinct("words")).alias("word")).where(F.length("word") >= MIN_WORD_LENGTH)
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(stop_words.select("word"), "word", "left_anti")
    chosen = counts.where(F.col("n").between(least, most * articles.count()))
    return [r["word"] for r in chosen.orderBy(F.desc("n"), "word").limit(size).collect()]


def article_words(news: DataFrame) -> DataFrame:
    """One row (words) per article: its words in order."""
    return news.where("content is not null").select(word_tokens(F.col("content")).alias("words"))


def press_topics(articles: DataFrame, stop_words: DataFrame, topics: int = 8, words: int = 10,
                 vocabulary: int = 20_000, seed: int = 42) -> DataFrame:
    """Each theme's most typical words: topic, share, rank, word, weight.

    ``articles`` comes from ``article_words``; it is read many times, so it
    should be stored. Topics are numbered by descending share of the
    articles; weight is the word's share of the theme. Articles with no word
    of the vocabulary have no theme, and without any there are no rows.
    """
    spark = articles.sparkSession
    schema = "topic int, share double, rank int, word string, weight double"
    known = theme_words(articles, stop_words, vocabulary)
    if not known:
        return spark.createDataFrame([], schema)
    counted = CountVectorizerModel.from_vocabulary(known, inputCol="words", outputCol="features").transform(articles)
    themed = counted.where(F.arrays_overlap("words", F.lit(known))).select("features")
    model = LDA(k=topics, seed=seed, maxIter=STEPS, subsamplingRate=SAMPLED, optimizeDocConcentration=False).fit(themed)
    shares = (model.transform(themed).select(F.posexplode(vector_to_array("topicDistribution")).alias("topic", "part"))
              .groupBy("topic").agg(F.avg("part").alias("share")).collect())
    share = {r["topic"]: r["share"] for r in shares}
    number = {topic: i for i, topic in enumerate(sorted(share, key=lambda t: (-share[t], t)))}
    rows = [(number[t["topic"]], share[t["topic"]], place, known[i], weight)
            for t in model.describeTopics(words).collect()
            for place, (i, weight) in enumerate(zip(t["termIndices"], t["termWeights"], strict=True), 1)]
    return spark.createDataFrame(sorted(rows), schema)
