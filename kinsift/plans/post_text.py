"""Jobs for counting, normalizing, vectorizing and indexing forum post text, and for keyword search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
)

from kinsift.functions.bags import round_for_ranking
from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.functions.text import (
    strip_non_alphanumeric,
    count_paragraphs,
    split_on_spaces,
)
from kinsift.jobs import job
from kinsift.operators.inverted_index import InvertedIndex
from kinsift.operators.lexicon import lemmatize
from kinsift.operators.ranking import number_rows, top_k_per_group
from kinsift.operators.sampling import split_holdout
from kinsift.operators.substrings import count_substrings
from kinsift.operators.tagger import tag_words, train_tagger, extract_word_contexts
from kinsift.operators.vocabulary import (
    Encoder,
    expand_counts,
    from_sparse_vectors,
    to_sparse_vectors,
)
from kinsift.plans.corpus import CorpusParams, read_corpus, read_holdout
from kinsift.sources.catalog import read_repartitioned, read_table
from kinsift.sources.lists import read_searches
from kinsift.storage import resolve_output_folder, save_table

EXAMPLE_SEARCHES = (
    "mevrin moglai tozaister sabrisem",
    "Plaidizoven, thithaplul ledrin qqzyx",
)


@job
def post_word_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the space-separated words in the posts, without normalization, and rank them by frequency."""
    words = read_repartitioned(spark, source, "posts").select(
        explode(split_on_spaces("text")).alias("word")
    )
    return number_rows(
        words.groupBy("word").agg(count("*").alias("occurrences")),
        [desc("occurrences"), "word"],
    )


@job
def post_paragraph_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the paragraphs in each post."""
    return read_table(spark, source, "posts").select(
        "post_id", count_paragraphs("text").alias("n_paragraphs")
    )


@job
def post_substring_counts(
    spark: SparkSession, source: str, shortest: int = 5, longest: int = 10
) -> DataFrame:
    """Count all substrings of `shortest` to `longest` characters, ignoring non-alphanumeric characters."""
    return count_substrings(
        read_table(spark, source, "posts"),
        strip_non_alphanumeric("text"),
        shortest,
        longest,
    )


@job
def post_lemmatized_text(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize each post, lemmatize words by their most common part of speech, and write the `lemmatized` table."""
    posts = lemmatize(
        read_table(spark, source, "posts"),
        "post_id",
        read_table(spark, source, "lexicon"),
    )
    texts = posts.select(
        "post_id",
        array_join("words", " ").alias("lemmatized"),
        size("words").alias("n_words"),
    )
    return save_table(texts, f"{resolve_output_folder(spark, output)}/lemmatized")


@job
def post_context_lemmas(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and save a part-of-speech `tagger`, tag each word in context, and lemmatize it according to its tag."""
    words = extract_word_contexts(
        read_repartitioned(spark, source, "posts"),
        "post_id",
        read_table(spark, source, "lexicon"),
    )
    tagged = tag_words(
        words, train_tagger(words, f"{resolve_output_folder(spark, output)}/tagger")
    )
    return tagged.select(
        "post_id", "sentence_no", "position", "word", "word_class", "lemma"
    )


@job
def post_vocabulary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Build the `vocabulary` table of the most frequent terms, with their counts and inverse document frequency."""
    return read_corpus(
        spark, source, output, corpus
    ).vocabulary.terms.withColumnRenamed("n_texts", "n_posts")


@job
def post_bags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Write each post to `bags` as a sparse term-frequency vector, and return its terms with TF-IDF weights."""
    output = resolve_output_folder(spark, output)
    posts = read_corpus(spark, source, output, corpus)
    vectors = to_sparse_vectors(
        posts.terms, ["post_id"], posts.vocabulary.terms.count()
    )
    terms = posts.vocabulary.describe(
        from_sparse_vectors(save_table(vectors, f"{output}/bags")), "term", "idf"
    )
    return terms.select(
        "post_id", "term_id", "term", "tf", (col("tf") * col("idf")).alias("tfidf")
    )


@job
def post_holdout_split(
    spark: SparkSession, source: str, base_percent: int = 95, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the posts into base and holdout query sets of exact sizes, using a deterministic shuffle."""
    return split_holdout(
        read_table(spark, source, "posts").select("post_id"),
        "post_id",
        base_percent,
        seed,
    ).rows


@job
def post_holdout_bags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Fit and save a vocabulary on the base posts only, and encode both base and holdout posts with it."""
    base, queries = read_holdout(spark, source, output, corpus)
    terms = base.terms.withColumn("side", lit("base")).unionByName(
        queries.terms.withColumn("side", lit("query"))
    )
    return terms.select("post_id", "term_id", "side", "term", "tf", "idf")


@job
def post_expanded_bags(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Expand bags of words into weighted sets with one element per occurrence, so set and bag similarity are equal."""
    elements = expand_counts(post_holdout_bags(spark, source, output, corpus))
    return elements.select("post_id", "term_id", "copy_no", col("idf").alias("weight"))


@job
def post_inverted_index(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Write each term's full posting list to the `posting_lists` table, sorted by term ID and then post ID."""
    output = resolve_output_folder(spark, output)
    posts = read_corpus(spark, source, output, corpus)
    numbered = number_rows(
        posts.terms.select("term_id", "post_id"),
        ["post_id"],
        ["term_id"],
        "position",
        start=0,
    )
    postings = posts.vocabulary.describe(numbered, "term", "n_texts").withColumnRenamed(
        "n_texts", "list_length"
    )
    postings = postings.select("term_id", "post_id", "term", "position", "list_length")
    return save_table(
        postings.sortWithinPartitions("term_id", "post_id"), f"{output}/posting_lists"
    )


@job
def post_keyword_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
) -> DataFrame:
    """Index the posts and return all matches for each keyword query, ranked by the number of matched terms."""
    return _rank_by_matched_terms(
        match_searches(
            read_searches(spark, source), *_index_posts(spark, source, output, corpus)
        )
    )


@job
def post_text_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
    searches: Sequence[str] = EXAMPLE_SEARCHES,
) -> DataFrame:
    """Index the posts and return all matches for each query in `searches`, including the post text.

    Writes `vocabulary` and `postings` to `output`, which `search_saved_texts` can reuse for later queries.
    """
    return search_posts(
        spark, source, *_index_posts(spark, source, output, corpus), searches
    )


@job
def keyword_cosine_ranking(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corpus: CorpusParams = CorpusParams(),
    k: int = 10,
) -> DataFrame:
    """Index the posts and return the top `k` matches for each keyword query by TF-IDF cosine similarity."""
    return top_k_by_cosine(
        match_searches(
            read_searches(spark, source), *_index_posts(spark, source, output, corpus)
        ),
        k,
    )


def match_searches(
    searches: DataFrame, index: InvertedIndex, encoder: Encoder
) -> DataFrame:
    """Return `post_id`, `matched_terms` and `cosine` for the posts matching each (`search_id`, `text`) query."""
    query_terms = encoder.terms(
        searches.withColumnRenamed("search_id", "query_id"), "query_id"
    )
    return index.search(query_terms).withColumnsRenamed(
        {"query_id": "search_id", "id": "post_id"}
    )


def search_posts(
    spark: SparkSession,
    source: str,
    index: InvertedIndex,
    encoder: Encoder,
    searches: Sequence[str],
) -> DataFrame:
    """Return the ranked hits for each query, identified by a 1-based `search_no`, with the source post's `text`."""
    queries = spark.range(1, numPartitions=1).select(
        posexplode(lit(list(searches)).cast("array<string>"))
    )
    hits = _rank_by_matched_terms(
        match_searches(
            queries.selectExpr("pos + 1 AS search_id", "col AS text"), index, encoder
        )
    )
    hits_with_text = hits.join(read_table(spark, source, "posts"), "post_id")
    return hits_with_text.select(
        col("search_id").alias("search_no"), "post_id", "matched_terms", "rank", "text"
    )


def top_k_by_cosine(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query by cosine similarity, keeping only positive scores."""
    order_by = [round_for_ranking("cosine", "cosine").desc(), "post_id"]
    return top_k_per_group(
        matches.filter(col("cosine") > 0), ["search_id"], order_by, k
    )


def _rank_by_matched_terms(matches: DataFrame) -> DataFrame:
    return number_rows(
        matches.drop("cosine"), [desc("matched_terms"), "post_id"], ["search_id"]
    )


def _index_posts(
    spark: SparkSession, source: str, output: str | None, corpus: CorpusParams
) -> tuple[InvertedIndex, Encoder]:
    output = resolve_output_folder(spark, output)
    posts = read_corpus(spark, source, output, corpus)
    return (
        InvertedIndex.build(
            posts.terms.withColumnRenamed("post_id", "id"), f"{output}/postings"
        ),
        posts.encoder,
    )
