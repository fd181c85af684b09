"""License detection by sentence matching (German et al., 2010), using column expressions and no shuffle.

Each text is split into sentences. License-related sentences are normalized and labeled with the identifier of the
pattern they match, and the identifier sequence is matched against ordered rules. Detection therefore depends on the
clauses and their order rather than on line breaks or comment markers, and a mere mention does not count as a grant.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from kinsift.functions.evaluation import with_column_evaluated_once
from kinsift.llm.expressions import let, null_to_empty
from kinsift.llm.license_rules import LicenseRules, build_default_rules

UNKNOWN = "unknown"

# Split at end punctuation, at a blank line, or before a line that starts a notice, but not in "v. 2.0" or "License: X".
_SENTENCE_END_PATTERN = (
    r"(?<!\b[vV])[.!?][\"')]?\s|(?<=\bmet|\bconditions):\s|\n[^\p{L}\p{N}\n]*+\n"
    r"|\n(?=\W{0,20}(?:Copyright|Licen[sc]ed |Licen[sc]e:|Released|SPDX|All [rR]ights|This |Permission))"
)


def scan_licenses(docs: DataFrame, rules: LicenseRules | None = None) -> DataFrame:
    """Scan the full `text` of each document for licenses and add the following columns.

    * `license_sentences`: license-related sentences, as structs of zero-based `number`, `text` and `identifier`. One
      that matches no pattern is labeled `unknown` and breaks any rule it interrupts, since it may be an extra condition.
    * `findings`: the sentence spans that match a rule, as structs of `license`, `first_sentence` and `last_sentence`.
    * `licenses`: the distinct licenses found, in order of appearance.

    Null and empty texts produce empty arrays. Rows are processed independently, so duplicates are preserved, nulls in
    other columns have no effect, and empty input gives empty output. Existing columns with these names are replaced.
    """
    rules = rules or build_default_rules()
    base_df = docs.drop("license_sentences", "findings", "licenses")
    labeled_df = with_column_evaluated_once(
        base_df,
        "license_sentences",
        _extract_license_sentences(null_to_empty("text"), rules),
    )
    matched_df = with_column_evaluated_once(
        labeled_df, "findings", _match_license_rules(col("license_sentences"), rules)
    )
    return matched_df.withColumn("licenses", array_distinct("findings.license"))


def _extract_license_sentences(text: Column, rules: LicenseRules) -> Column:
    def contains_keywords(
        passage: Column, keyword_groups: Iterable[Iterable[str]]
    ) -> Column:
        def matches_any_group(lowered: Column) -> Column:
            matches = (
                reduce(Column.__and__, map(lowered.contains, stems), lit(True))
                for stems in keyword_groups
            )
            return reduce(Column.__or__, matches, lit(False))

        return let(passage, matches_any_group)

    def has_cue(sentence: Column) -> Column:
        return contains_keywords(
            regexp_replace(lower(sentence["text"]), r"\s\W*+", " "),
            [[cue] for cue in rules.cues],
        )

    def passes_prefilter(passage: Column) -> Column:
        longest_cue_words = sorted({max(cue.split(), key=len) for cue in rules.cues})
        return contains_keywords(
            lower(passage), [*([word] for word in longest_cue_words), *rules.keywords]
        )

    def label_sentence(sentence: Column) -> Column:
        patterns = [
            (identifier, f" (?:{pattern}) ")
            for identifier, pattern in rules.sentences.items()
        ]
        identifier = let(
            _normalize_sentence(sentence["text"], rules),
            lambda words: _first_match(words, patterns),
        )
        return sentence.withField("identifier", identifier)

    parts = F.filter(
        split(text, _SENTENCE_END_PATTERN), lambda part: part.rlike(r"[\p{L}©]")
    )
    numbered = transform(
        parts,
        lambda part, index: struct(index.alias("number"), trim(part).alias("text")),
    )
    candidates = transform(
        F.filter(numbered, lambda sentence: passes_prefilter(sentence["text"])),
        label_sentence,
    )
    sentences = F.filter(
        candidates,
        lambda sentence: (sentence["identifier"] != UNKNOWN) | has_cue(sentence),
    )
    # Most texts contain no keyword group and no cue's longest word, so they can skip sentence splitting.
    return when(passes_prefilter(text), sentences).otherwise(array())


def _normalize_sentence(sentence: Column, rules: LicenseRules) -> Column:
    """Reduce a sentence to lowercase words and numbers, each surrounded by spaces, and canonicalize synonyms."""
    expanded = replace(
        replace(lower(sentence), lit("©"), lit(" copyright ")), lit("+"), lit(" plus ")
    )
    words = regexp_replace(concat(lit(" "), expanded, lit(" ")), r"[^\p{L}\p{N}]+", " ")
    return reduce(
        lambda text, synonym: regexp_replace(text, *synonym), rules.synonyms, words
    )


def _match_license_rules(sentences: Column, rules: LicenseRules) -> Column:
    """Find rule matches by serializing sentences as `<identifier:number>` and evaluating each rule as a regex."""

    def build_rule_pattern(sequence: str) -> str:
        terms = (
            (re.escape(term.removesuffix("?")), "?" * term.endswith("?"))
            for term in sequence.split()
        )
        return "".join(
            rf"(?:<{identifier}:\d+>){quantifier}" for identifier, quantifier in terms
        )

    def parse_finding(span: Column) -> Column:
        return struct(
            _first_match(
                span, [(name, f"^{pattern}$") for name, pattern in patterns]
            ).alias("license"),
            regexp_extract(span, r":(\d+)>", 1).cast("int").alias("first_sentence"),
            regexp_extract(span, r":(\d+)>$", 1).cast("int").alias("last_sentence"),
        )

    patterns = [(name, build_rule_pattern(sequence)) for name, sequence in rules.rules]
    serialized = transform(
        sentences, lambda x: format_string("<%s:%s>", x["identifier"], x["number"])
    )
    combined_pattern = "|".join(pattern for _, pattern in patterns)
    return transform(
        regexp_extract_all(array_join(serialized, ""), lit(combined_pattern), 0),
        parse_finding,
    )


def _first_match(text: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    return coalesce(
        *(when(text.rlike(pattern), name) for name, pattern in patterns), lit(UNKNOWN)
    )
