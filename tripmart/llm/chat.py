"""Training texts from logged conversations.

Chat logs often hold a snapshot of a conversation after every turn, so most
are the beginning of a longer one. Each turn gets a hash of the conversation
up to there. A conversation whose last hash occurs inside another is one of
its snapshots and is left out; the maximal ones are written in a chat format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.workspace import Workspace

START, END = "<|im_start|>", "<|im_end|>"
ORDER = ("turn", "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """The maximal conversations: (conv_id, n_turns, snapshots, text).

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of
    ``turn``, then role and text; exact repeats of a turn count once, and rows
    without conv_id are left out. Conversations with equal turns count as one,
    under the smallest id; ``snapshots`` is how many there were. A turn
    without role is written as ``user``, one without text as empty. Markers of
    the format inside a text are broken up by a space.
    """
    work = Workspace(turns.sparkSession, "chat")
    turns = turns.select("conv_id", *ORDER).where("conv_id is not null").distinct()
    upto = Window.partitionBy("conv_id").orderBy(*ORDER)
    numbered = turns.withColumn("n", F.row_number().over(upto))
    # Hashes of numbered turns add up, by exclusive or, to the hash of the beginning they form.
    so_far = upto.rowsBetween(Window.unboundedPreceding, 0)
    content = [F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))]
    hashed = numbered.select(
        "conv_id",
        "n",
        F.bit_xor(F.xxhash64("n", *content)).over(so_far).alias("one"),
        F.bit_xor(F.xxhash64(F.lit("second"), *content, "n")).over(so_far).alias("two"),
        (F.lead("n").over(upto).isNull()).alias("last"),
    )
    hashed = work.store(hashed, "hashed")
    beginning = ["n", "one", "two"]
    whole = hashed.where("last").groupBy(*beginning).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots"))
    inner = hashed.where("not last").select(*beginning).distinct()
    maximal = work.store(whole.join(inner, beginning, "left_anti").select("conv_id", "snapshots"), "maximal")

    mark = F.regexp_replace(content[1], r"<\|", "< |")
    line = F.concat(F.lit(START), content[0], F.lit("\n"), mark, F.lit(END))
    rendered = turns.join(maximal, "conv_id").groupBy("conv_id", "snapshots").agg(
        F.array_sort(F.collect_list(F.struct(*ORDER, line.alias("line")))).alias("lines")
    )
    return rendered.select(
        "conv_id",
        F.size("lines").alias("n_turns"),
        "snapshots",
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"),
    )
