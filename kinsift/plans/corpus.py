"""Shared preprocessing for the post jobs: read raw posts and encode their terms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinsift.functions.hashing import DEFAULT_SEED
from kinsift.operators.lexicon import Analyzer
from kinsift.operators.sampling import Holdout, split_holdout
from kinsift.operators.stop_words import StopWords
from kinsift.operators.vocabulary import Encoder, Vocabulary, to_bags
from kinsift.session import run_in_parallel
from kinsift.sources.catalog import read_table
from kinsift.sources.lists import STOP_WORDS_FILE, read_list
from kinsift.storage import materialize_parquet, resolve_output_folder


@dataclass(frozen=True)
class CorpusParams:
    """Corpus settings: vocabulary size, percentage of posts in the base set of a holdout split, and random seed."""

    vocabulary_size: int = 5_000
    base_percent: int = 95
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Corpus:
    """Raw `posts`, their encoded `terms` (`post_id`, `term`, `term_id`, `tf`, `idf`), and the encoder used."""

    posts: DataFrame
    n_posts: int
    terms: DataFrame
    encoder: Encoder

    @property
    def vocabulary(self) -> Vocabulary:
        """The encoder's saved vocabulary."""
        return self.encoder.vocabulary

    def bags(self, binary: bool = False) -> DataFrame:
        """Return `id` and `bag` (bag of words) for each post with at least one term."""
        return to_bags(self.terms, ["post_id"], binary)


def read_stop_words(spark: SparkSession, source: str) -> StopWords:
    """Read the stop word list from `source`."""
    return StopWords(read_list(spark, source, STOP_WORDS_FILE))


def read_analyzer(spark: SparkSession, source: str) -> Analyzer:
    """Build an analyzer from the lexicon and stop words in `source`."""
    return Analyzer(
        read_table(spark, source, "lexicon"), read_stop_words(spark, source)
    )


def load_encoder(spark: SparkSession, source: str, folder: str) -> Encoder:
    """Build an encoder from the lexicon and stop words in `source` and the vocabulary saved in `folder`."""
    analyzer, vocabulary = run_in_parallel(
        spark,
        lambda: read_analyzer(spark, source),
        lambda: Vocabulary.open(spark, f"{folder}/vocabulary"),
    )
    return Encoder(analyzer, vocabulary)


def split_posts(spark: SparkSession, source: str, params: CorpusParams) -> Holdout:
    """Split the posts in `source` into base and holdout sets."""
    return split_holdout(
        read_table(spark, source, "posts"), "post_id", params.base_percent, params.seed
    )


def encode_corpus(
    posts: DataFrame,
    n_posts: int,
    analyzer: Analyzer,
    output: str,
    params: CorpusParams,
) -> Corpus:
    """Analyze the posts once, fit a vocabulary, save it to `output/vocabulary`, and encode the posts with it."""
    term_counts = materialize_parquet(analyzer.term_counts(posts, "post_id"))
    vocabulary = Vocabulary.fit(
        term_counts, n_posts, f"{output}/vocabulary", params.vocabulary_size
    )
    return Corpus(
        posts, n_posts, vocabulary.encode(term_counts), Encoder(analyzer, vocabulary)
    )


def read_corpus(
    spark: SparkSession, source: str, output: str | None, params: CorpusParams
) -> Corpus:
    """Read all posts in `source` and encode them with a vocabulary fitted on the full set."""
    posts = read_table(spark, source, "posts")
    analyzer, n_posts = run_in_parallel(
        spark, lambda: read_analyzer(spark, source), posts.count
    )
    return encode_corpus(
        posts, n_posts, analyzer, resolve_output_folder(spark, output), params
    )


def read_holdout(
    spark: SparkSession, source: str, output: str | None, params: CorpusParams
) -> tuple[Corpus, Corpus]:
    """Return the base and holdout corpora, both encoded with a vocabulary fitted on the base posts only."""
    analyzer, split = run_in_parallel(
        spark,
        lambda: read_analyzer(spark, source),
        lambda: split_posts(spark, source, params),
    )
    base = encode_corpus(
        split.side("base"),
        split.n_base,
        analyzer,
        resolve_output_folder(spark, output),
        params,
    )
    holdout_posts = split.side("query")
    return base, Corpus(
        holdout_posts,
        split.n_query,
        base.encoder.terms(holdout_posts, "post_id"),
        base.encoder,
    )
