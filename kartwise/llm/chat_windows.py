"""Cutting conversations into training windows of a bounded number of tokens.

Prefix sums of turn tokens decide which window a turn is new in, so windows begin and end with
turns. Each window opens with the system turn, repeats the end of the window before, and then has its new
turns. The loss covers what assistants say in new turns, so every reply is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
# What common chat templates take for control strings, after their first character.
_CONTROL = r"(\||/?INST\]|/?s>)"
# Tokens that the template itself adds to a turn.
TURN_TOKENS = 4
# Turns whose tokens are summed before the sums of a conversation are added up.
SPAN = 256


def escape(text: Column) -> Column:
    """Put a backslash after the first character of control strings, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """Escape a role, which ends with its line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    lines = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(lines, F.lit("\\\\"), F.lit("\\"))


def token_estimate(text: Column) -> Column:
    """Marks of punctuation and words, long ones in pieces of six characters."""
    return F.regexp_count(text, F.lit(r"\w{1,6}|[^\w\s]"))


def place_turns(turns: DataFrame, tokens: str | None = None) -> DataFrame:
    """(conv_id, at, before, system_tokens): each turn with the tokens of all turns before it, and of its system turn.

    ``tokens`` names a column of token counts; without it, or where it is null, they are estimated.

    Sums go up in two steps, over ``SPAN`` turn numbers and then over a conversation's spans, so
    that a conversation with very many turns isn't one task's work.
    """
    rows = turns.select("conv_id", F.struct(F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("at"), (F.col(tokens) if tokens else F.lit(None)).cast("bigint").alias("tokens"))
    rows = rows.withColumn("span", F.floor(F.col("at.turn") / SPAN)).withColumn("tokens", F.coalesce("tokens", token_estimate(F.col("at.text"))) + TURN_TOKENS)
    spans = rows.groupBy("conv_id", "span").agg(F.sum("tokens").alias("all"), F.min_by("tokens", F.when(F.col("at.role") == "system", F.col("at"))).alias("system"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = spans.select(F.col("conv_id").alias("c"), F.col("span").alias("s"), F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("base"), F.coalesce(F.first("system", ignorenulls=True).over(whole), F.lit(0)).alias("system_tokens"))
    within = Window.partitionBy("conv_id", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    return rows.join(spans, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("span") == F.col("s"))).select("conv_id", "at", (F.col("base") + F.col("inside")).alias("before"), "system_tokens")


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256, tokens: str | None = None) -> DataFrame:
    """Windows of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, window, text, n_repeated (leading turns that repeat others) and loss, an
    array of (begin, length) in characters of the text. Turns go by number; equal numbers by role
    and text; null numbers first; null roles and texts count as empty. Half of what the system turn leaves of the
    budget, and at least an eighth of the budget, is for new turns, and up to ``history`` tokens are for repeated ones.
    Since turns stay whole, a window exceeds that by its last turn at most. ``tokens`` names a column with each
    turn's token count by the tokenizer in use; without it counts are estimated. Repeated rows are turns of their own. Null conversations are one.
    """
    room = F.greatest(F.floor((F.lit(budget) - F.col("system_tokens")) / 2), F.lit(max(budget // 8, 1)))
    placed = place_turns(turns, tokens).withColumn("room", room).withColumn("own", F.floor(F.col("before") / F.col("room")))
    placed = placed.withColumn("history", F.least(F.lit(history), F.col("room")))
    # A turn is new in its own window, and may be history in the next.
    next_too = (F.col("own") + 1) * F.col("room") - F.col("before") <= F.col("history")
    uses = F.array(F.struct(F.col("own").alias("window"), F.lit(False).alias("repeated")), F.when(next_too, F.struct((F.col("own") + 1).alias("window"), F.lit(True).alias("repeated"))))
    rows = placed.select("conv_id", "at", "before", "history", F.explode(F.filter(uses, lambda u: u.isNotNull())).alias("use")).select("conv_id", "at", "before", "history", "use.*")
    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("before", "at", "repeated"))).alias("turns"), F.min(F.when(~F.col("repeated"), F.col("before"))).alias("start"), F.max("history").alias("history")
    ).where(F.col("start").isNotNull())
    kept = F.filter("turns", lambda t: ~t.repeated | (F.col("start") - t.before <= F.col("history")))
    system = placed.where(F.col("at.role") == "system").groupBy("conv_id").agg(F.min(F.struct("before", "at")).alias("system")).withColumnRenamed("conv_id", "c")
    windows = windows.withColumn("turns", kept).join(system, F.col("conv_id").eqNullSafe(F.col("c")), "left")
    absent = F.col("system").isNotNull() & (F.col("system.before") < F.element_at("turns", 1).before)
    opening = F.array(F.struct(F.col("system.before").alias("before"), F.col("system.at").alias("at"), F.lit(True).alias("repeated")))
    windows = windows.select("conv_id", "window", F.when(absent, F.concat(opening, "turns")).otherwise(F.col("turns")).alias("turns"))

    def piece(t: Column) -> Column:
        head, body = F.concat(F.lit(BEGIN), _escape_role(t.at.role), F.lit("\n")), escape(t.at.text)
        return F.struct(F.concat(head, body, F.lit(END)).alias("text"), F.length(head).alias("head"), F.length(body).alias("body"), (~t.repeated & (t.at.role == "assistant")).alias("learn"), t.repeated.alias("repeated"))

    windows = windows.select("conv_id", "window", F.transform("turns", piece).alias("pieces"))
    offset = lambda i: F.aggregate(F.slice("pieces", 1, i), F.lit(0), lambda n, p: n + F.length(p.text))
    spans = F.transform("pieces", lambda p, i: F.when(p.learn, F.struct((offset(i) + p.head).alias("begin"), p.body.alias("length"))))
    return windows.select(
        "conv_id", "window", F.array_join(F.transform("pieces", lambda p: p.text), "").alias("text"),
        F.size(F.filter("pieces", lambda p: p.repeated)).alias("n_repeated"), F.filter(spans, lambda s: s.isNotNull()).alias("loss"),
    )


def read_turns(text: str | Column) -> Column:
    """The (role, text) turns of a formatted window."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        cut = F.instr(piece, "\n")
        body = piece.substr(cut + 1, F.length(piece) - cut - len(END))
        return F.struct(_unescape_role(piece.substr(F.lit(1), cut - 1)).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation, digests of its turns and of the text under the loss mask.

    SHA-256 runs over a conversation in order, so a conversation's windows meet in one row.
    """
    new = F.expr("slice(all_turns, n_repeated + 1, greatest(size(all_turns) - n_repeated, 0))")
    learned = F.transform("loss", lambda s: unescape(F.col("text").substr(s.begin + 1, s.length)))
    read = windows.withColumn("all_turns", read_turns("text")).withColumn("new", new)
    rows = read.select("conv_id", F.struct(
        "window", F.size("new").alias("n"), F.length("text").alias("chars"), F.array_join(learned, "").alias("learned"),
        F.array_join(F.transform("new", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("said"),
    ).alias("w"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"))
    joined = lambda field: F.array_join(F.transform("w", lambda w: w[field]), "")
    total = lambda field: F.aggregate("w", F.lit(0).cast("bigint"), lambda n, w: n + w[field])
    return whole.select(
        "conv_id", total("n").alias("n_turns"), F.sha2(joined("said").cast("binary"), 256).alias("turns_sha256"), F.length(joined("learned")).cast("bigint").alias("loss_chars"),
        F.sha2(joined("learned").cast("binary"), 256).alias("loss_sha256"), total("chars").alias("formatted_chars"),
    )
