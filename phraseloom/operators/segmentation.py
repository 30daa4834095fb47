"""Sentence segmentation for XML topics and plain text.

Each file is split into one row per token. State that depends on earlier tokens, such as being inside a
code block or an inline element, is computed with cumulative window functions. All steps are partitioned
by ``file_id``, so the files are shuffled once, and no group is larger than one input file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    is_valid_utf8,
    lag,
    last,
    lead,
    lit,
    ltrim,
    nullif,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)

from phraseloom.functions import markup
from phraseloom.functions.columns import (
    with_pushdown_barrier,
    coalesce_array,
    coalesce_zero,
    collect_sorted_structs,
)
from phraseloom.functions.markup import DITA, MarkupVocabulary
from phraseloom.functions.text import split_into_sentences, normalise_whitespace
from phraseloom.operators.ordering import first_per_key
from phraseloom.session import stored


def check_topics(files: DataFrame) -> DataFrame:
    """Deduplicate by ``file_id``, apply :func:`with_status`, and store the result so each file is validated once."""
    return stored(with_status(files.dropDuplicates(["file_id"])))


def with_status(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` (``ok``, ``empty`` or ``malformed``) and, unless it is ok, a ``reason``."""
    content = col("content")
    is_empty = content.isNull() | content.rlike(r"\A\x{FEFF}?[ \t\r\n]*+\z")
    reason = (
        when(is_empty, "the file has no content")
        .when(~is_valid_utf8(content), "the file is not UTF-8")
        .otherwise(markup.xml_syntax_error(try_validate_utf8(content)))
    )
    status = (
        when(is_empty, "empty")
        .when(col("reason").isNotNull(), "malformed")
        .otherwise("ok")
    )
    return files.withColumn("reason", reason).withColumn("status", status)


def filter_parsable(checked_files: DataFrame) -> DataFrame:
    """Return the files that passed :func:`check_topics`."""
    return checked_files.where(col("status") == "ok")


def filter_unparsable(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed :func:`check_topics`, in the quarantine schema."""
    return checked_files.where(col("status") != "ok").select(
        "file_id", "uri", "modified_at", "content", "status", "reason"
    )


def get_latest_files(checked_files: DataFrame) -> DataFrame:
    """Return the latest parsable file for each ``uri``, by ``(modified_at, file_id)``."""
    return first_per_key(
        filter_parsable(checked_files), ["uri"], [desc("modified_at"), desc("file_id")]
    )


def tokenize_topics(
    checked_files: DataFrame,
    vocabulary: MarkupVocabulary = DITA,
    keep_layout: bool = False,
) -> DataFrame:
    """Tokenize the parsable files into ``(file_id, seq, token)`` rows, annotated with the columns below.

    Indentation and block end tags, about half of all tokens, are dropped unless ``keep_layout`` is set.

    - ``text``: the normalised text of a translatable node, otherwise null.
    - ``opens``, ``closes``: whether the token is a start or an end tag; a self-closing tag is both.
    - ``is_inline_tag``: whether the tag belongs to an inline element.
    - ``depth``: the number of inline elements open after the token.
    - ``block_no``: the running count of start tags that are neither inline nor ignored.
    """
    token, name = col("token"), col("name")
    files = (
        filter_parsable(checked_files)
        .select("file_id", "content")
        .repartition("file_id")
    )
    tokens = files.select(
        "file_id", posexplode(markup.tokenize_xml(col("content"))).alias("seq", "token")
    )
    tokens = tokens.withColumn(
        "name", with_pushdown_barrier(markup.tag_name(token))
    ).withColumns(
        {
            "opens": name.isNotNull() & ~token.startswith("</"),
            "closes": name.isNotNull()
            & (token.startswith("</") | token.endswith("/>")),
            "is_inline_tag": name.isNotNull() & name.isin(*vocabulary.inline),
        }
    )
    depth_delta = col("opens").cast("int") - col("closes").cast("int")
    is_ignored_tag = name.isin(*vocabulary.ignored)
    if not keep_layout:
        is_relevant_tag = col("opens") | col("is_inline_tag") | is_ignored_tag
        tokens = tokens.where(
            when(name.isNull(), token.rlike(r"\S")).otherwise(is_relevant_tag)
        )
    tokens = tokens.withColumns(
        {
            "is_ignored": last(
                when(is_ignored_tag, ~col("closes")), ignorenulls=True
            ).over(_cumulative_window()),
            "depth": F.sum(when(col("is_inline_tag"), depth_delta).otherwise(0)).over(
                _cumulative_window()
            ),
            "block_no": count_if(
                col("opens") & ~col("is_inline_tag") & ~is_ignored_tag
            ).over(_cumulative_window()),
        }
    )
    # The only text that can precede the root element is a byte order mark, which would be the first token.
    is_translatable = (col("seq") > 0) & ~col("is_ignored").eqNullSafe(True)
    text = when(is_translatable, markup.token_text(token))
    return tokens.withColumn("text", with_pushdown_barrier(text)).drop("is_ignored")


def extract_text_nodes(
    checked_files: DataFrame, vocabulary: MarkupVocabulary = DITA
) -> DataFrame:
    """Return each file's translatable text nodes as ``(file_id, pos, text, is_inline)``, numbered from 0."""
    nodes = tokenize_topics(checked_files, vocabulary).where(col("text").isNotNull())
    return nodes.select(
        "file_id",
        _text_node_position().alias("pos"),
        "text",
        (col("depth") > 0).alias("is_inline"),
    )


def extract_inline_runs(
    checked_files: DataFrame, vocabulary: MarkupVocabulary = DITA
) -> DataFrame:
    """Return each outermost inline element as ``(file_id, run_no, markup)``, rendered as it appears in a sentence."""
    starts_run = col("opens") & (col("depth") == when(col("closes"), 0).otherwise(1))
    return (
        _extract_text_pieces(tokenize_topics(checked_files, vocabulary))
        .where(~col("is_outer"))
        .withColumn(
            "run_no", (count_if(starts_run).over(_cumulative_window()) - 1).cast("int")
        )
        .groupBy("file_id", "run_no")
        .agg(
            ltrim(
                array_join(collect_sorted_structs("seq", "piece")["piece"], "")
            ).alias("markup")
        )
    )


def extract_headings(
    checked_files: DataFrame, vocabulary: MarkupVocabulary = DITA
) -> DataFrame:
    """Return ``(file_id, heading)`` per parsable file, concatenating the text in the root's first ``title`` child."""
    file_window = Window.partitionBy("file_id")
    cumulative_window = file_window.orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    depth_delta = col("opens").cast("int") - col("closes").cast("int")
    starts_child = col("opens") & (col("ancestors") == 1)
    starts_title = starts_child & (markup.tag_name(col("token")) == "title")
    in_heading = (
        col("text").isNotNull()
        & (col("ancestors") > 1)
        & (col("child") == col("title_child"))
    )
    nodes = sort_array(collect_list(when(in_heading, struct("seq", "text"))))
    return (
        tokenize_topics(checked_files, vocabulary, keep_layout=True)
        .withColumn(
            "ancestors", F.sum(depth_delta).over(cumulative_window) - depth_delta
        )
        .withColumn("child", count_if(starts_child).over(cumulative_window))
        .withColumn(
            "title_child", F.min(when(starts_title, col("child"))).over(file_window)
        )
        .groupBy("file_id")
        .agg(array_join(nodes["text"], " ").alias("heading"))
    )


def segment_topics(
    checked_files: DataFrame, vocabulary: MarkupVocabulary = DITA
) -> DataFrame:
    """Split each file into sentences as ``(file_id, ord, pos, text)``, preserving inline markup.

    Text outside inline elements is split at each period followed by a space. An inline element is appended
    to the current sentence. Text that follows it in the same block continues that sentence,
    which is then split again and takes the ``pos`` of the later text.
    """
    return assemble_sentences(
        split_sentence_fragments(tokenize_topics(checked_files, vocabulary))
    )


def with_sentences(
    checked_files: DataFrame, vocabulary: MarkupVocabulary = DITA
) -> DataFrame:
    """Replace each parsable file's ``content`` with ``sentences``, a possibly empty array of ``(pos, text)``."""
    sorted_sentences = transform(
        collect_sorted_structs("ord", "pos", "text"),
        lambda sentence: sentence.dropFields("ord"),
    )
    sentences_by_file = (
        segment_topics(checked_files, vocabulary)
        .groupBy("file_id")
        .agg(sorted_sentences.alias("sentences"))
    )
    files = filter_parsable(checked_files).drop("content")
    return files.join(sentences_by_file, "file_id", "left").withColumn(
        "sentences", coalesce_array("sentences")
    )


def topic_inventory(files: DataFrame, vocabulary: MarkupVocabulary = DITA) -> DataFrame:
    """Run :func:`check_topics` and replace ``content`` with ``sentence_count``, which is null for unparsable files."""
    checked_files = check_topics(files)
    counts = segment_topics(checked_files, vocabulary).groupBy("file_id").count()
    sentence_count = when(col("status") == "ok", coalesce_zero("count"))
    return (
        checked_files.join(counts, "file_id", "left")
        .withColumn("sentence_count", sentence_count)
        .drop("content", "count")
    )


def split_sentence_fragments(tokens: DataFrame) -> DataFrame:
    """Explode tokens into one row per sentence fragment, adding ``(ord, part, fragment, sentence_pos)``."""
    is_outer = col("is_outer")
    piece = col("piece")
    next_outer = coalesce(
        "outer_text", expr("lead(outer_text) IGNORE NULLS").over(_token_window())
    )
    # Inline markup is split only if the text after it continues the sentence.
    should_split = is_outer | col("next_outer.is_joined").eqNullSafe(True)
    ends_previous_sentence = col("follows_period") & piece.startswith(" ")
    fragments = (
        when(~should_split, array(piece))
        .when(
            ends_previous_sentence,
            array_prepend(split_into_sentences(substr(piece, lit(2))), ""),
        )
        .otherwise(split_into_sentences(piece))
    )
    starts_sentence = col("is_first") | (is_outer & ~col("is_joined"))
    running_sentence_count = F.sum(
        starts_sentence.cast("int") + size("fragments") - 1
    ).over(_cumulative_window())
    return (
        _extract_text_pieces(tokens)
        .withColumn("outer_text", when(is_outer, struct("pos", "is_joined")))
        .withColumn("next_outer", next_outer)
        .withColumns(
            {
                "fragments": fragments,
                "sentence_pos": when(should_split, col("next_outer.pos")),
            }
        )
        .withColumn("first_ord", running_sentence_count - size("fragments"))
        .select(
            *tokens.columns,
            "first_ord",
            "sentence_pos",
            posexplode("fragments").alias("part", "fragment"),
        )
        .withColumn("ord", (col("first_ord") + col("part")).cast("int"))
        .drop("first_ord")
    )


def assemble_sentences(fragments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`split_sentence_fragments` output into ``(file_id, ord, pos, text)`` plus any ``extra_aggs``."""
    return fragments.groupBy("file_id", "ord").agg(
        coalesce_zero(F.max("sentence_pos")).alias("pos"),
        array_join(collect_sorted_structs("seq", "fragment")["fragment"], "").alias(
            "text"
        ),
        *extra_aggs,
    )


def segment_plain_text(documents: DataFrame) -> DataFrame:
    """Split ``(doc_id, text)`` documents into ``(doc_id, ord, text)`` sentences; blank documents produce no rows."""
    text = nullif(normalise_whitespace(col("text")), lit(""))
    return documents.select(
        "doc_id", posexplode(split_into_sentences(text)).alias("ord", "text")
    )


def _extract_text_pieces(tokens: DataFrame) -> DataFrame:
    """Filter to text nodes and inline tags, adding the ``piece`` of output text that each one contributes."""
    text = col("text")
    opens = col("opens")
    closes = col("closes")
    window = _token_window()
    content_tokens = tokens.where(col("is_inline_tag") | text.isNotNull()).withColumns(
        {
            "pos": _text_node_position(),
            "is_outer": text.isNotNull() & (col("depth") == 0),
            "is_first": row_number().over(window) == 1,
            "block_of_tag_before": lag(
                when(col("is_inline_tag"), col("block_no"))
            ).over(window),
            "follows_period": lag(text.endswith(".")).over(window).eqNullSafe(True),
            "follows_start_tag": lag(opens & ~closes, default=False).over(window),
            "precedes_end_tag": lead(closes & ~opens, default=False).over(window),
        }
    )
    is_joined = col("is_outer") & col("block_of_tag_before").eqNullSafe(col("block_no"))
    start_tag = concat(
        when(col("is_first"), "").otherwise(" "),
        markup.normalise_start_tag(col("token")),
        when(closes | col("precedes_end_tag"), "/>").otherwise(">"),
    )
    piece = (
        when(opens, start_tag)
        .when(closes & col("follows_start_tag"), "")
        .when(closes, concat(lit("</"), "name", lit(">")))
        .when(is_joined, concat(lit(" "), text))
        .otherwise(text)
    )
    return content_tokens.withColumns({"is_joined": is_joined, "piece": piece})


def _token_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("seq")


def _cumulative_window() -> WindowSpec:
    return _token_window().rowsBetween(Window.unboundedPreceding, 0)


def _text_node_position() -> Column:
    return (count("text").over(_cumulative_window()) - 1).cast("int")
