"""Write conversations as training text with a loss flag for every segment.

A template states the marks around a turn, which roles may follow which, and whose text is learned.
The order of turns is checked by the state machine those rules describe: the state is the last role.
Control strings inside texts are escaped reversibly, so no text can pose as a turn of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role ``head_end`` text ``close`` makes a turn; all marks but ``head_end`` begin with
    ``control``. ``follows`` maps a role to the roles that may come after it, "" standing for the
    start."""

    control: str = "<|"
    open: str = "<|im_start|>"
    head_end: str = "\n"
    close: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: Column) -> Column:
        """Double the last character of every control string: no mark has it doubled."""
        return F.replace(text, F.lit(self.control), F.lit(self.control + self.control[-1]))

    def unescape(self, text: Column) -> Column:
        return F.replace(text, F.lit(self.control + self.control[-1]), F.lit(self.control))

    def escape_role(self, role: Column) -> Column:
        return F.replace(self.escape(role), F.lit(self.head_end), F.lit(f"{self.control}n>"))

    def unescape_role(self, role: Column) -> Column:
        return self.unescape(F.replace(role, F.lit(f"{self.control}n>"), F.lit(self.head_end)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (``text``, ``loss``) in order, ``n_turns``, and
    ``first_misplaced``, the number from 1 of the first turn that may not stand where it does (0 if
    the order is valid). Joined segment texts are the training text.

    Turns are ordered by ``turn``, those without one last, then by role and text; repeated rows are
    turns of their own. A null role or text is empty. A conversation is one value, so a very long one
    is put together in a single task. Other columns are not read."""
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNull().alias("unplaced"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    moves = F.array(*(F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after))
    roles = whole.select("conv_id", "turns", F.concat(F.array(F.lit("")), F.transform("turns", lambda t: t["role"])).alias("roles"))
    allowed = F.transform("turns", lambda t, i: F.array_contains(moves, F.concat_ws("\n", F.get("roles", i), t["role"])))

    def segments(t: Column) -> Column:
        segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            segment(F.concat(F.lit(template.open), template.escape_role(t["role"]), F.lit(template.head_end)), F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)))

    return roles.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_position(allowed, False).alias("first_misplaced"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def joined_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, unescaped."""
    parts = F.split(text, f"\\Q{template.open}\\E", -1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.head_end, 1)
        begin = F.length(role) + len(template.head_end)
        body = F.substring(part, begin + 1, F.length(part) - begin - len(template.close))
        return F.struct(template.unescape_role(role).alias("role"), template.unescape(body).alias("text"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations say when read back: hashes of their turns and of the text under
    the loss mask, to compare with the source."""
    read = formatted.select("conv_id", "first_misplaced", joined_text().alias("formatted"), template.unescape(
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("learned"))
    read = read.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "first_misplaced")


def read_conversations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "conversations")).select("conv_id", "turn", "role", "text")
