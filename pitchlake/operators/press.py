"""Gold press tables: alias mentions, player links, the news table and word counts.

Substring links (an article body containing an alias, a player name
containing an alias) become an equi-join: an alias is keyed by its beginning,
and a text gives what stands at each of its places where an alias' first
characters occur, cut to the lengths of the aliases that begin so. Only equal
strings meet, so the work grows with the text's length and not with the number
of aliases, even if many share a word. Unless there are very many, no text is
written or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.aggregates import sort_columns
from pitchlake.functions.text import fold_case_accents, whole_word_pattern, word_tokens
from pitchlake.operators.cleaning import TOPIC_NEWS_SQL
from pitchlake.operators.sqltext import with_views
from pitchlake.operators.stats import EVENTS_VIEW, PLAYER_STATS_SQL_BODY
from pitchlake.session import shared_dir

NEWS_ARTICLE_COLUMNS = ["title", "content", "author", "source", "publish_time"]
MIN_WORD_LENGTH = 4
# First characters of an alias by which places in a text are chosen.
GRAM = 4
# First characters of an alias that make its key.
START = 64
# Bytes of aliases that are sent to every task.
BROADCAST = 32 << 20


def _any_of(chars: list[str]) -> str:
    """A pattern for one character out of ``chars``; for any character if they are many."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]" if len(chars) <= 200 else "."


def _contains_pairs(hay: DataFrame, text: str, needles: DataFrame, needle: str) -> DataFrame:
    """All (hay row, needle row) pairs where ``hay[text]`` contains ``needles[needle]``.

    Returns the columns of both sides. Row multiplicity of ``hay`` is kept.
    Needles of up to ``BROADCAST`` bytes go to every task, so each text is
    tested where it is read. With more, only texts that hold a needle's start
    are looked up again.
    """
    start = F.left(needle, F.lit(START))
    keys = needles.withColumns({"_start": start, "_size": F.length(start), "_gram": F.left(needle, F.lit(GRAM))})
    known = keys.agg(
        F.collect_set(F.length("_gram")).alias("lengths"), F.max("_size").alias("most"),  # 0 to GRAM
        *(F.collect_set(F.when(F.col("_size") >= i, F.substring("_gram", i, 1))).alias(f"c{i}") for i in range(1, GRAM + 1)),
        F.coalesce(F.sum(F.octet_length(needle) + F.lit(100)), F.lit(0)).alias("bytes")).first()
    lengths, few, most = set(known["lengths"]), known["bytes"] <= BROADCAST, known["most"] or 1
    # What follows each place of the text where a needle may start, as far as the longest start reaches.
    first = min(lengths - {0}, default=1)
    begin = "".join(_any_of(known[f"c{i}"]) for i in range(1, first + 1)) if lengths - {0} else "(?!)"
    places = F.regexp_extract_all(text, F.lit(f"(?s)(?=({begin}.{{0,{most - first}}}))"), F.lit(1))
    if 0 in lengths:  # an empty needle is in every text
        places = F.concat(F.array(F.lit("")), places)
    grams = F.array_distinct(F.array(*(F.left("_place", F.lit(n)) for n in sorted(lengths - {0}) or [1])))
    sizes = F.broadcast(keys.groupBy("_gram").agg(F.collect_set("_size").alias("_sizes")))

    def starts(texts: DataFrame) -> DataFrame:
        """The places with a needle's first characters, cut to the sizes of the needles that have them."""
        found = texts.withColumn("_place", F.explode(F.array_distinct(places)))
        found = found.withColumn("_gram", F.explode(grams) if len(lengths - {0}) > 1 else grams[0])
        return (found.join(sizes, "_gram").withColumn("_size", F.explode("_sizes"))
                .withColumn("_start", F.left("_place", F.col("_size"))).drop("_gram", "_sizes"))

    keys = keys.drop("_gram")
    if few:
        pairs = starts(hay).join(F.broadcast(keys), ["_start", "_size"])
    else:
        # Row ids are fixed in a reliable checkpoint before both uses: recomputing
        # a lost shuffle output may reorder rows and so renumber them.
        shared_dir(hay.sparkSession)
        keyed = hay.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
        pairs = (starts(keyed.select("_row", text)).drop(text).join(keys, ["_start", "_size"]).join(keyed, "_row"))
    # A needle that occurs more than once counts at its first place.
    at = F.instr(F.col(text), F.col(needle))
    once = (F.col(needle) == "") | ((at > 0) & (F.substring(F.col(text), at, F.lit(most)) == F.col("_place")))
    return pairs.filter(once).select(*hay.columns, *needles.columns)


def _alias_needles(aliases: DataFrame, fold: bool = False) -> DataFrame:
    key = fold_case_accents(F.col("alias")) if fold else F.lower(F.col("alias"))
    return aliases.select("alias", key.alias("_needle"))


def _count_per_alias(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    counts = pairs.groupBy("alias").agg(F.count(F.lit(1)).alias("mentions"))
    return (aliases.select("alias").join(counts, "alias", "left")
            .select("alias", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")))


def alias_pairs(news: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per article row and alias in its body, ignoring case: the alias and the article's other columns."""
    bodies = news.withColumn("_body", F.lower(F.col("content"))).drop("content")
    return _contains_pairs(bodies, "_body", _alias_needles(aliases), "_needle").drop("_body", "_needle")


def press_mentions(news: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per alias, the number of article rows whose lower-cased body contains it.

    Case is ignored, accents are not; an alias inside a longer word counts.
    Aliases never mentioned get 0.
    """
    return _count_per_alias(alias_pairs(news.select("content"), aliases), aliases)


def press_mentions_whole_words(news: DataFrame, aliases: DataFrame) -> DataFrame:
    """As ``press_mentions``, counting an alias only where it stands as a whole word.

    The matched text must not touch a letter or digit (any script) on either
    side. The cheap substring test runs first; only its hits pay for the
    regular expression.
    """
    bodies = news.select(F.lower(F.col("content")).alias("_body"))
    pairs = _contains_pairs(bodies, "_body", _alias_needles(aliases), "_needle")
    whole = pairs.filter(F.regexp_like(F.col("_body"), whole_word_pattern(F.col("_needle"))))
    return _count_per_alias(whole.select("alias"), aliases)


def _link_players(players: DataFrame, mentions: DataFrame, name: Column, alias: Column) -> DataFrame:
    hay = players.select("player", "team", "actions", "avg_duration", name.alias("_name"))
    needles = mentions.select(alias.alias("_alias"), "mentions")
    pairs = _contains_pairs(hay, "_name", needles, "_alias")
    return pairs.select("player", "team", "actions", "avg_duration", "mentions")


def player_press(players: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per (player row, alias) with the alias inside the name, case-sensitive."""
    return _link_players(players, mentions, F.col("player"), F.col("alias"))


def player_press_folded(players: DataFrame, mentions: DataFrame) -> DataFrame:
    """As ``player_press``, comparing after lower-casing and removing accents."""
    return _link_players(players, mentions, fold_case_accents(F.col("player")),
                         fold_case_accents(F.col("alias")))


def news_articles(news: DataFrame) -> DataFrame:
    """The gold news table: five columns, rows with a body."""
    return news.filter(F.col("content").isNotNull()).select(*NEWS_ARTICLE_COLUMNS)


def press_words(news: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """One row per word occurrence of at least ``min_length`` letters."""
    return (news.select(F.explode(word_tokens(F.col("content"))).alias("word"))
            .filter(F.length("word") >= min_length))


def word_frequencies(news: DataFrame, stop_words: DataFrame,
                     min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Occurrences of each press word, stop words and short tokens dropped.

    Partial aggregation inside each task keeps a common word to one row per
    task before the shuffle. Spark places the stop-word anti-join below the
    count; with the small stop-word list broadcast, it is a hash lookup per
    token in the scan stage.
    """
    counts = press_words(news, min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("frequency"))
    return counts.join(stop_words.select("word"), "word", "left_anti").select("word", "frequency")


WORD_ORDER = ("-frequency", "word")


def distinct_words_approx(news: DataFrame, stop_words: DataFrame,
                          min_length: int = MIN_WORD_LENGTH,
                          relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct press words.

    Each task folds its words into a fixed-size sketch, so no word list is
    shuffled.
    """
    words = press_words(news, min_length).join(stop_words.select("word"), "word", "left_anti")
    return words.agg(F.approx_count_distinct("word", relative_error).cast("double")
                     .alias("distinct_words"))


def top_words_approx(news: DataFrame, stop_words: DataFrame, k: int = 20,
                     min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """The k most frequent press words with their counts as estimates.

    The counts come from the partially aggregated word count and are exact,
    which is within any error bound.
    """
    freq = word_frequencies(news, stop_words, min_length)
    return top_rows(freq.withColumn("frequency", F.col("frequency").cast("double")),
                    WORD_ORDER, k).select("rank", "word", "frequency")


def top_rows(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows in ``order`` (names, '-' for descending) with their rank 1..k.

    ``limit`` after ``orderBy`` plans a per-task top-k; the ranking window
    then only sees those k rows.
    """
    cols = sort_columns(order)
    top = df.orderBy(*cols).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*cols)).cast("int"))


# Reference SQL (DuckDB); ``topic_news`` and ``silver_players`` come from CTEs.
PRESS_MENTIONS_SQL_BODY = """
SELECT a.alias, count(n.content)::BIGINT AS mentions
FROM press_aliases a LEFT JOIN topic_news n ON contains(lower(n.content), lower(a.alias))
GROUP BY a.alias
"""

PRESS_MENTIONS_WHOLE_WORDS_SQL_BODY = r"""
SELECT a.alias, count(n.content)::BIGINT AS mentions
FROM press_aliases a LEFT JOIN topic_news n
  ON regexp_matches(lower(n.content),
       '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(a.alias)) || '([^\p{L}\p{Nd}]|$)')
GROUP BY a.alias
"""

PLAYER_PRESS_SQL_BODY = """
SELECT p.player, p.team, p.actions, p.avg_duration, m.mentions
FROM silver_players p JOIN press_mentions m ON contains(p.player, m.alias)
"""

NEWS_ARTICLES_SQL_BODY = """
SELECT title, content, author, source, publish_time FROM topic_news WHERE content IS NOT NULL
"""

WORD_FREQUENCIES_SQL_BODY = r"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(regexp_split_to_array(
             regexp_replace(lower(content), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'),
             '[ \t\n\x0B\f\r]+')) AS word FROM topic_news)
WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""

PLAYER_PRESS_FOLDED_SQL_BODY = """
SELECT p.player, p.team, p.actions, p.avg_duration, m.mentions
FROM silver_players p
JOIN press_mentions m ON contains(strip_accents(lower(p.player)), strip_accents(lower(m.alias)))
"""

TOPIC_VIEW = ("topic_news", TOPIC_NEWS_SQL)
PRESS_MENTIONS_SQL = with_views(PRESS_MENTIONS_SQL_BODY, TOPIC_VIEW)
PRESS_MENTIONS_WHOLE_WORDS_SQL = with_views(PRESS_MENTIONS_WHOLE_WORDS_SQL_BODY, TOPIC_VIEW)
_LINK_VIEWS = (TOPIC_VIEW, EVENTS_VIEW, ("silver_players", PLAYER_STATS_SQL_BODY),
               ("press_mentions", PRESS_MENTIONS_SQL_BODY))
PLAYER_PRESS_SQL = with_views(PLAYER_PRESS_SQL_BODY, *_LINK_VIEWS)
PLAYER_PRESS_FOLDED_SQL = with_views(PLAYER_PRESS_FOLDED_SQL_BODY, *_LINK_VIEWS)
NEWS_ARTICLES_SQL = with_views(NEWS_ARTICLES_SQL_BODY, TOPIC_VIEW)
WORD_FREQUENCIES_SQL = with_views(WORD_FREQUENCIES_SQL_BODY, TOPIC_VIEW)
