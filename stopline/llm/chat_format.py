r"""Format conversations as training text with a loss mask, and parse them back into turns.

Each turn is rendered as `### role: text</turn>` followed by a newline. Backslash is the escape
character. It is inserted before every backslash, inside every `###` and `</turn>` in a role or
text, and before every colon in a role, so the two delimiters appear only where the template
emits them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stopline.llm.reply_trees import select_best_paths
from stopline.llm.texts import let

OPENING, AFTER_ROLE, CLOSING = "### ", ": ", "</turn>\n"
TEXT_ESCAPE_PATTERN = r"\\|(?<=##)#|(?<=<)/(?=turn>)"
ROLE_ESCAPE_PATTERN = TEXT_ESCAPE_PATTERN + "|:"
TURN_PATTERN = rf"(?s)\A{OPENING}((?:[^:\\]|\\.)*+){AFTER_ROLE}(.*)"

BRANCH_COLUMNS = ["conv_id", "branch", "path_score"]
BLOCK_CHARS = 512


def format_conversations(
    messages: DataFrame, max_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each path that `select_best_paths` selects from `messages` as one row.

    Returns conv_id, branch, path_score, formatted and loss_spans. Each span is the zero-based
    start and the length, in code points, of one escaped message from `trained_role`. A null role
    or text is treated as an empty string.
    """
    role = _escape("role", ROLE_ESCAPE_PATTERN)
    text = _escape("text", TEXT_ESCAPE_PATTERN)
    turns = select_best_paths(messages, max_branches).withColumn("text", text)
    turns = turns.withColumn(
        "turn", concat(lit(OPENING), role, lit(AFTER_ROLE), "text", lit(CLOSING))
    )
    length = F.length("text").cast("long")
    end = F.sum(F.length("turn")).over(
        Window.partitionBy(*BRANCH_COLUMNS).orderBy("place")
    ) - len(CLOSING)
    span = struct((end - length).alias("start"), length.alias("length"))
    turns = turns.withColumn("span", when(col("role") == trained_role, span))
    sorted_turns = sort_array(collect_list(struct("place", "turn")))
    return turns.groupBy(*BRANCH_COLUMNS).agg(
        array_join(sorted_turns["turn"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped (role, text) structs, one per turn."""
    return transform(
        array_remove(split(formatted, CLOSING), ""),
        lambda turn: struct(
            _unescape(regexp_extract(turn, TURN_PATTERN, 1)).alias("role"),
            _unescape(regexp_extract(turn, TURN_PATTERN, 2)).alias("text"),
        ),
    )


def extract_masked_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, concatenated and unescaped.

    Spark locates a code point by scanning from the start of the string. Extracting each span from
    only the blocks it overlaps keeps the cost linear in the length of the conversation.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block = (span["start"] / BLOCK_CHARS).cast("int")
        offset = span["start"] % BLOCK_CHARS
        num_blocks = ceil((offset + span["length"]) / BLOCK_CHARS).cast("int")
        block_text = array_join(F.slice(blocks, first_block + 1, num_blocks), "")
        return block_text.substr(offset + 1, span["length"])

    blocks = regexp_extract_all(formatted, lit(f"(?s).{{1,{BLOCK_CHARS}}}"), 0)
    span_texts = let(
        blocks, lambda blocks: transform(spans, lambda span: extract_span(blocks, span))
    )
    return _unescape(array_join(span_texts, ""))


def summarize_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and checksums to validate each formatted conversation against its source."""
    formatted = col("formatted")
    parsed = conversations.select(
        "conv_id",
        "formatted",
        parse_turns(formatted).alias("turns"),
        extract_masked_text(formatted, col("loss_spans")).alias("masked"),
    )
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _escape(col_name: str, pattern: str) -> Column:
    return regexp_replace(coalesce(col_name, lit("")), pattern, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")
