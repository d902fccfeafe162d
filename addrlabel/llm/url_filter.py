"""URL filter: fixed rules for hosts and paths, and a learned verdict for all others.

Host names often join words, so a host is first cut into words: the Viterbi
algorithm finds the likeliest split under word frequencies.  A multinomial naive
Bayes model then weighs the words of host and path.

Both learn from the pages.  Word frequencies come from their texts and from the words
that URLs keep apart; a name is never taken as a word just because it is a host's name.
A host is an example to block if at least half of its pages mention an unwanted topic
in their text, and an example to allow otherwise.  Where such a host names the topic
itself (``casino-win``), its other words are not held against other hosts.  Both
verdicts count as equally likely beforehand, so rare topics are not missed.

Word counts and weights are tables of any size.  They are joined to the words of the
distinct hosts and paths, and to the parts that a name could be cut into.

A null URL, or one without ``://``, has an empty host and path and is allowed.  A null
page text makes its host no example.  Repeated rows are judged alike and count as often as they come.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table
from addrlabel.session import stored

# (rule, verdict): a host with its subdomains, then the start of a path.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))

# Words by which a page's text shows an unwanted topic: adult content, gambling, pills, spam, fraud.
TOPICS = """adult porn xxx escort hentai milf
casino bets betting poker slots jackpot roulette gambling
pills viagra cialis steroids
spam clickbait linkfarm backlinks ads adserver popups
warez keygen phishing malware""".split()

LONGEST_WORD = 24
_LETTERS = re.compile(r"[^\W\d_]+")
_NO_TEXT = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>"


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as (rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a name without separators (Viterbi), by the counts of its parts."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            n = counts.get(name[start:end])
            # An unknown word is the less likely the longer it is.
            cost = math.log(total / n) if n else math.log(total) + 2.3 * (end - start)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _lists(function, text: str) -> Column:
    """An array of strings for each text."""
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([function(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    return F.arrow_udf(each, "array<string>")(text)


def name_parts(name: str) -> list[str]:
    """All different parts of a name that could be words."""
    return list({name[i:k] for i in range(len(name)) for k in range(i + 1, min(i + LONGEST_WORD, len(name)) + 1)})


def letter_runs(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}]+"), "")


def count_words(urls: DataFrame, texts: DataFrame) -> DataFrame:
    """(word, n, names): how often texts, hosts and paths have a word, and how often it is a whole host label."""
    labels = F.filter(F.split(F.lower("host"), "[.]"), lambda part: part.rlike(r"^\p{L}+$"))
    listed = urls.sparkSession.createDataFrame([(w, 10, 0) for w in TOPICS], "word string, n long, names long")
    parts = [(texts, F.col("words"), 1, 0), (urls, letter_runs(F.concat_ws("/", "host", "path")), 1, 0), (urls, labels, 0, 1)]
    for rows, words, n, names in parts:
        counted = rows.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("k"))
        listed = listed.unionByName(counted.select("word", (F.col("k") * n).alias("n"), (F.col("k") * names).alias("names")))
    return listed.groupBy("word").agg(F.sum("n").alias("n"), F.sum("names").alias("names"))


def split_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``hosts`` with the ``words`` of each distinct host."""
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1
    placed = hosts.select("host", F.posexplode(_lists(_LETTERS.findall, "host")).alias("at", "name"))
    names = placed.select("name").distinct()
    known = (names.select("name", F.explode(_lists(name_parts, "name")).alias("word")).join(counts, "word")
             # That a name exists does not make it one word.
             .withColumn("n", F.when(F.col("name") == F.col("word"), F.col("n") - F.col("names")).otherwise(F.col("n")))
             .where("n > 0").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known")))

    def split(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, parts in batches:
            yield pa.array([split_name(t, {p["word"]: p["n"] for p in k or ()}, total)
                            for t, k in zip(texts.to_pylist(), parts.to_pylist())], pa.list_(pa.string()))

    cut = stored(names.join(known, "name", "left")
                 .select("name", F.arrow_udf(split, "array<string>")("name", "known").alias("part")), "names")
    words = (placed.join(cut, "name").groupBy("host")
             .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda s: s["part"]))
                  .alias("words")))
    return hosts.join(words, "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def word_weights(sides: DataFrame) -> DataFrame:
    """Naive Bayes weights (word, weight) from tables of ``words`` and ``blamed`` words with counts of ``allowed`` and ``unwanted`` URLs.

    Each word starts with one example, divided like all words, so that a word never seen weighs nothing.
    A word weighs against a URL only by the examples in which it was blamed.
    """
    listed = sides.sparkSession.createDataFrame([(w, 0, 1, 1) for w in TOPICS],
                                                "word string, allowed long, unwanted long, blamed long")
    each = sides.select(F.explode("words").alias("word"), "allowed", "unwanted", "blamed").withColumn(
        "blamed", F.when(F.array_contains("blamed", F.col("word")), F.col("unwanted")).otherwise(0))
    seen = stored(each.unionByName(listed).groupBy("word")
                  .agg(*(F.sum(c).alias(c) for c in ("allowed", "unwanted", "blamed"))), "word_sides")
    allowed, unwanted = seen.agg(F.sum("allowed"), F.sum("unwanted")).first()
    allowed, unwanted = allowed + 1, unwanted + 1 - len(TOPICS)
    share = unwanted / (allowed + unwanted)

    def against(count: str) -> Column:
        return F.log((F.col(count) + share) / (F.col("allowed") + 1 - share) * (allowed / unwanted))

    weight = F.least(against("unwanted"), F.greatest(F.lit(0.0), against("blamed")))
    # Decimals add up to the same sum in any order.
    return seen.select("word", weight.cast("decimal(18,12)").alias("weight"))


def weighed(texts: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    """(key, words, odds): the words of each distinct host or path and the sum of their weights."""
    odds = (texts.select(key, F.explode("words").alias("word")).join(weights, "word")
            .groupBy(key).agg(F.sum("weight").alias("odds")))
    return texts.select(key, "words").join(odds, key, "left").withColumn("odds", F.coalesce("odds", F.lit(0)).cast("double"))


def judge_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, host, path, the rule that fits and the verdict for (page_id, url, html)."""
    topics = F.array(*map(F.lit, TOPICS))
    texts = pages.select(letter_runs(F.regexp_replace("html", _NO_TEXT, " ")).alias("words"), "page_id", "url")
    urls = stored(texts.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                               F.arrays_overlap("words", topics).cast("long").alias("topical")), "urls")
    counts = stored(count_words(urls, texts), "word_counts")
    by_host = urls.groupBy("host").agg(F.count("topical").alias("n"), F.coalesce(F.sum("topical"), F.lit(0)).alias("topical"))
    bad = (F.col("n") > 0) & (2 * F.col("topical") >= F.col("n")) & (F.col("host") != "")
    named = F.array_intersect("words", topics)
    hosts = stored(split_hosts(by_host, counts)
                   .select("host", "words", F.when(F.size(named) > 0, named).otherwise(F.col("words")).alias("blamed"),
                           F.when(bad, 0).otherwise(F.col("n")).alias("allowed"),
                           F.when(bad, F.col("n")).otherwise(0).alias("unwanted")), "hosts")
    of_hosts = hosts.select("host", (F.col("unwanted") > 0).cast("long").alias("bad"),
                            ((F.col("unwanted") > 0) & (F.size(named) == 0)).alias("unexplained"))
    by_path = (urls.join(of_hosts, "host")
               .groupBy("path").agg(F.sum(1 - F.col("bad")).alias("allowed"), F.sum("bad").alias("unwanted"),
                    F.max("unexplained").alias("unexplained")))
    paths = stored(by_path.select("path", _lists(lambda p: ["/" + w for w in _LETTERS.findall(p.lower())], "path")
                                  .alias("words"), "allowed", "unwanted", "unexplained")
                   .withColumn("blamed", F.when(F.col("unexplained"), F.col("words")).otherwise(F.array().cast("array<string>")))
                   .drop("unexplained"), "paths")
    weights = stored(word_weights(hosts.drop("host").unionByName(paths.drop("path"))), "word_weights")
    of_host = stored(weighed(hosts, "host", weights), "host_odds").toDF("host", "host_words", "host_odds")
    of_path = stored(weighed(paths, "path", weights), "path_odds").toDF("path", "path_words", "path_odds")
    judged = (urls.join(of_host, "host").join(of_path, "path")
              .withColumn("fixed", matching_rule("host", "path"))
              .withColumn("log_odds", F.col("host_odds") + F.col("path_odds")))
    verdict = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fixed.rule").alias("rule"),
                         F.coalesce("fixed.verdict", verdict).alias("verdict"),
                         F.concat("host_words", "path_words").alias("words"), "log_odds")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
