"""Detect the licence of every file in a set of directory trees using only DataFrame operations.

Lines and paragraphs are matched against licence templates by cosine similarity of sparse TF-IDF
vectors. A file without a notice of its own inherits from the licence file in the nearest
ancestor directory.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    from_json,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from wellpanel.llm import frames
from wellpanel.llm.licence_templates import ALL_RIGHTS_RESERVED, standard_templates
from wellpanel.operators.joins import Lookup, join_lookups, lookup_join
from wellpanel.runtime import checkpoint, get_shuffle_partitions

# A file's lowercased paragraphs that contain any of these are also scored together as one notice.
LICENCE_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "rights reserved",
        "permission",
        "redistribut",
        "public domain",
    ),
    *("released under", "creative commons", "cc by"),
)

_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([._-][^/]*)?$"
# Source file extensions: the header of ``license_check.py`` applies only to that file.
_PROGRAM_FILE = (
    r"(?i)\.(c|cc|cpp|cs|go|h|hpp|java|jsx?|kt|php|pl|py|rb|rs|scala|sh|swift|tsx?)$"
)
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
_WORD = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]*+"
_RESULT_COLUMNS = ("licence", "similarity", "licence_from", "licence_path")


def scan_licences(
    files: DataFrame,
    path_col: str = "path",
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.7,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Replace each file's text with its ``licence``, match ``similarity`` and licence source.

    ``licence_from`` is ``file`` or ``directory``, and ``licence_path`` is the file containing the
    notice. All four columns are null if no licence is found. The full text is searched, by line
    and by paragraph. A licence grant takes precedence over "all rights reserved"; matches are then
    ranked by highest similarity, with ties broken by licence name and path.

    Paths are separated by ``/``. A file with null or empty text still inherits a licence; one with
    a null path does not. ``templates`` are ``(licence, text)`` pairs and default to the standard
    templates. ``keywords`` only select the paragraphs that are also scored together; a notice can
    match without containing any of them.
    """
    spark = files.sparkSession
    path = col(path_col).cast("string")
    text = frames.sanitise_text(text_col)
    is_licence_file = (
        path.isNotNull() & path.rlike(_LICENCE_FILE) & ~path.rlike(_PROGRAM_FILE)
    )
    row_id_col, dir_col, passages_col, file_notice_col, dir_notice_col = (
        frames.temp_column_name() for _ in range(5)
    )
    with frames.shuffle_cleanup(spark):
        template_vectors = _template_vectors(spark, templates or standard_templates())
        key_terms = _select_key_terms(template_vectors, min_similarity)
        # This is the only scan of the full texts.
        files = checkpoint(
            files.withColumns(
                {
                    row_id_col: monotonically_increasing_id(),
                    dir_col: regexp_extract(path, r"(?s)^(.*/)?", 0),
                    passages_col: _extract_passages(
                        text, is_licence_file, key_terms, keywords
                    ),
                }
            ).drop(text_col)
        )
        metadata_cols = [path.alias("path"), is_licence_file.alias("is_licence_file")]
        passages = files.select(
            row_id_col, dir_col, *metadata_cols, explode(passages_col).alias("passage")
        )
        passages = passages.withColumn("passage_id", frames.text_digest(col("passage")))
        matches = _match_templates(passages, template_vectors, min_similarity)
        notices = lookup_join(
            passages.drop("passage"), matches, ["passage_id"], "inner"
        )
        notices = checkpoint(notices.withColumn("notice", _ranked_notice()))

        file_notices = notices.groupBy(row_id_col).agg(
            F.min("notice").alias(file_notice_col)
        )
        declared_notices = (
            notices.filter("is_licence_file").groupBy(dir_col).agg(F.min("notice"))
        )
        dir_notices = _resolve_inherited_notices(
            files.select(dir_col), declared_notices
        ).toDF(dir_col, dir_notice_col)
        joined = join_lookups(
            files.drop(passages_col),
            [Lookup(file_notices, [row_id_col]), Lookup(dir_notices, [dir_col])],
        )

    has_file_notice = col(file_notice_col).isNotNull()
    notice = coalesce(file_notice_col, dir_notice_col)
    result_exprs = [
        notice["licence"],
        -notice["dissimilarity"],
        when(has_file_notice, "file").when(notice.isNotNull(), "directory"),
        when(has_file_notice, path).otherwise(notice["path"]),
    ]
    return joined.withColumns(dict(zip(_RESULT_COLUMNS, result_exprs))).drop(
        row_id_col, dir_col, file_notice_col, dir_notice_col
    )


def _select_key_terms(template_vectors: DataFrame, min_similarity: float) -> list[str]:
    """Select prefilter terms: a passage needs at least one to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's weights for the shared terms, so
    terms are skipped as long as their combined norm stays below the threshold in every template.
    The order does not affect the final matches. Short words common to many licences are skipped
    first, since they are also likely to occur in ordinary prose.
    """
    squared_weights, idfs = defaultdict(dict), {}
    for template, term, idf, weight in template_vectors.select(
        "template", "term", "idf", "weight"
    ).collect():
        squared_weights[term][template], idfs[term] = weight**2, idf

    def rarity_score(term: str) -> float:
        return sum(len(word) ** 2 + idfs[word] ** 2 for word in term.split(" "))

    skipped_sq_norms, key_terms = {}, set()
    for term in sorted(sorted(squared_weights), key=rarity_score):
        # A bigram containing a key term is already covered by that term.
        if key_terms.isdisjoint(term.split(" ")):
            new_sq_norms = {
                t: skipped_sq_norms.get(t, 0) + sq_weight
                for t, sq_weight in squared_weights[term].items()
            }
            if round(math.sqrt(max(new_sq_norms.values())), 9) < min_similarity:
                skipped_sq_norms |= new_sq_norms
            else:
                key_terms.add(term)
    return sorted(key_terms)


def _build_terms_regex(terms: Sequence[str]) -> str:
    """Build a regex that matches any text containing one of the terms.

    Terms are grouped by first character to limit the alternatives tried at each position.
    """

    def term_to_regex(term: str) -> str:
        words = (
            f"{w}(?![a-z])" if w.isalpha() else re.escape(w) for w in term.split(" ")
        )
        return _WORD_SEPARATOR.join(words)

    letter_patterns, digit_patterns = [], []
    for first_char, group in groupby(
        sorted(map(term_to_regex, terms)), key=lambda term: term[0]
    ):
        suffixes = (term[1:] for term in group)
        (letter_patterns if first_char.isalpha() else digit_patterns).append(
            f"{first_char}(?:{'|'.join(suffixes)})"
        )
    return "|".join([f"(?<![a-z])(?:{'|'.join(letter_patterns)})", *digit_patterns])


def _extract_passages(
    text: Column,
    is_licence_file: Column,
    key_terms: Sequence[str],
    keywords: Sequence[str],
) -> Column:
    """Extract candidate passages: each line, each paragraph and one combined passage.

    The combined passage is the full text for a licence file, and otherwise all paragraphs that
    contain a keyword. Only passages without a key term are filtered out, since they cannot match.
    """
    pattern = _build_terms_regex(key_terms)

    def has_key_term(passage: Column) -> Column:
        return passage.rlike(pattern)

    def has_keyword(passage: Column) -> Column:
        return reduce(or_, (passage.contains(keyword) for keyword in keywords))

    def split_passages(lower_text: Column) -> Column:
        lines, paragraphs = (
            split(lower_text, delimiter) for delimiter in ("\n", _BLANK_LINE)
        )
        keyword_text = array_join(F.filter(paragraphs, has_keyword), "\n")
        combined = when(is_licence_file, lower_text).otherwise(keyword_text)
        return array_distinct(
            F.filter(concat(lines, paragraphs, array(combined)), has_key_term)
        )

    # Wrap the text in an array so it is lowercased once rather than at every reference.
    return flatten(
        transform(F.filter(array(lower(text)), has_key_term), split_passages)
    )


def _term_frequencies(df: DataFrame, keys: Sequence[str], text: Column) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram."""
    bigrams_expr = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    )
    return (
        df.select(*keys, regexp_extract_all(text, lit(_WORD), 0).alias("words"))
        .selectExpr(
            *keys, f"explode(concat(words, array_compact({bigrams_expr}))) AS term"
        )
        .groupBy(*keys, "term")
        .agg((1 + ln(count("*"))).alias("tf"))
    )


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the ``idf`` and L2-normalised TF-IDF ``weight`` per ``template`` and ``term``.

    Document frequency counts distinct licences, regardless of how many templates each one has.
    """
    pairs = from_json(lit(json.dumps(templates)), "array<array<string>>")
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(posexplode(pairs).alias("template", "pair"))
        .selectExpr("template", "pair[0] AS licence", "pair[1] AS text")
    )
    doc_freq = size(collect_set("licence").over(Window.partitionBy("term")))
    n_licences = len({licence for licence, _ in templates})
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    return checkpoint(
        _term_frequencies(templates_df, ["template", "licence"], lower("text"))
        .withColumn("idf", 1 + ln(n_licences / doc_freq))
        .select("template", "licence", "term", "idf", (weight / norm).alias("weight"))
    )


def _match_templates(
    passages: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``licence`` and ``similarity`` per distinct passage that meets the threshold.

    Out-of-vocabulary terms, such as a copyright holder's name, add to the passage's norm with the
    minimum IDF. Cosine similarity is bounded by the norm of the in-vocabulary part of the unit
    vector, so passages where that is below ``min_similarity`` are pruned.
    """
    distinct_passages = passages.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    # The data is small but CPU-intensive, so repartition explicitly to prevent AQE coalescing.
    distinct_passages = distinct_passages.repartition(
        1 + get_shuffle_partitions(passages.sparkSession), "passage_id"
    )
    in_vocab_weight = col("tf") * col("idf")
    passage_weight = coalesce(in_vocab_weight, "tf")

    def l2_norm(weight: Column) -> Column:
        return sqrt(F.sum(weight * weight).over(Window.partitionBy("passage_id")))

    unnormalised = {
        "own_weight": passage_weight,
        "known_part": l2_norm(in_vocab_weight),
    }
    return (
        _term_frequencies(distinct_passages, ["passage_id"], col("passage"))
        .join(
            broadcast(template_vectors.select("term", "idf").distinct()), "term", "left"
        )
        .withColumns(
            {
                name: value / l2_norm(passage_weight)
                for name, value in unnormalised.items()
            }
        )
        .filter(F.round("known_part", 9) >= min_similarity)
        .join(broadcast(template_vectors.drop("idf")), "term")
        .groupBy("passage_id", "template", "licence")
        .agg(F.round(F.sum(col("own_weight") * col("weight")), 9).alias("similarity"))
        .groupBy("passage_id")
        .agg(
            min_by("licence", struct(-col("similarity"), "licence")).alias("licence"),
            F.max("similarity").alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _ranked_notice() -> Column:
    """Build a sortable notice struct whose minimum is the highest-priority notice."""
    return struct(
        (col("licence") == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-col("similarity")).alias("dissimilarity"),
        "licence",
        "path",
    )


def _resolve_inherited_notices(
    directories: DataFrame, declared_notices: DataFrame
) -> DataFrame:
    """Return each directory's declared notice, falling back to its nearest ancestor's."""
    ancestors = (
        directories.toDF("folder")
        .distinct()
        .selectExpr(
            "folder", "explode(sequence(0, regexp_count(folder, '/'))) AS depth"
        )
        .selectExpr(
            "*",
            "if(depth = 0, '', concat(substring_index(folder, '/', depth), '/')) AS ancestor",
        )
    )
    ancestor_notices = lookup_join(
        ancestors, declared_notices.toDF("ancestor", "notice"), ["ancestor"], "inner"
    )
    return ancestor_notices.groupBy("folder").agg(max_by("notice", "depth"))
