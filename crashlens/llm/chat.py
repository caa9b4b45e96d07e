"""Chat transcripts as training windows with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.storage import stored

OPEN, MIDDLE, CLOSE = '<turn role="', '">', "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without the characters that turn markup consists of."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_windows(turns: DataFrame, budget: int = 4096, history: int = 1024) -> DataFrame:
    """``turns (conv_id, turn, role, text)`` as windows of at most ``budget`` tokens.

    Returns ``conv_id, window, text, n_repeated, loss``. Running sums of turn
    tokens cut a conversation between turns. A turn counts as many tokens as it
    has bytes with its markup, more than any byte-level tokenizer makes of it
    in any language. Each window after the first repeats a leading system turn,
    then the turns that lie within ``history`` tokens before its start. ``loss``
    lists ``(start, length)`` in characters of each assistant text that is new
    in the window, so every such text is a target once. The first
    ``n_repeated`` turns are repeats.

    Turns are put in order of ``turn``, nulls first, then role and text. Null
    roles and texts are empty ones, repeated rows are turns of their own, and
    rows with a null ``conv_id`` form one conversation. A turn longer than a
    third of what history and system turn leave has a window of its own, the
    only kind that may exceed the budget. Other columns are not read.
    """
    talk = Window.partitionBy("conv_id")
    in_order = talk.orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head, body = F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(MIDDLE)), escaped(F.col("text"))
    rows = rows.withColumn("tokens", F.octet_length(F.concat(head, body, F.lit(CLOSE))))
    rows = rows.select(
        "*",
        F.row_number().over(in_order).alias("place"),
        F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
    )
    lead = (F.col("place") == 1) & (F.col("role") == "system")
    rows = rows.withColumn("start", F.col("end") - F.col("tokens"))
    free = F.greatest(budget - history - F.max(F.when(lead, F.col("tokens")).otherwise(0)).over(talk), F.lit(3))
    # Turns join the window in which they start. It is two thirds of the free tokens wide, so a turn of up to a third still fits.
    rows = rows.withColumn("long", F.when(3 * F.col("tokens") > free, 1).otherwise(0)).withColumn("place_in", F.floor(1.5 * F.col("start") / free))
    cut = 2 * F.sum("long").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("long")
    rows = rows.withColumn("cut", cut).withColumn("place_in", F.when(F.col("long") == 0, F.col("place_in")))
    rows = rows.withColumn("window", F.dense_rank().over(talk.orderBy("cut", "place_in")) - 1)
    last = F.max("window").over(talk.orderBy("start").rangeBetween(0, history))
    shown = F.when(lead, F.sequence(F.lit(0), F.col("windows"))).otherwise(F.sequence(F.col("window"), F.col("last")))
    rows = rows.select("*", F.max("window").over(talk).alias("windows"), last.alias("last"))
    placed = rows.withColumn("own", F.col("window")).withColumn("window", F.explode(shown)).withColumn("new", F.col("window") == F.col("own"))

    placed = placed.select("conv_id", "window", "place", "role", "new", F.length(head).alias("ahead"), F.length(body).alias("length"),
                           F.concat(head, body, F.lit(CLOSE)).alias("piece"))
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.col("ahead"))
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(F.col("offset").alias("start"), "length"))
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "piece"))), lambda p: p["piece"]), "").alias("text"),
        F.count_if(~F.col("new")).alias("n_repeated"),
        F.array_sort(F.collect_list(target)).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``(conv_id, window, place, role, text)``: every turn of formatted windows once."""
    pieces = F.split("text", CLOSE)
    fresh = F.slice(pieces, F.col("n_repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("n_repeated").cast("int"))
    parts = F.split("piece", MIDDLE)
    return windows.select("conv_id", "window", F.posexplode(fresh).alias("place", "piece")).select(
        "conv_id", "window", "place",
        unescaped(F.substring(parts[0], len(OPEN) + 1, 2**31 - 1)).alias("role"),
        unescaped(parts[1]).alias("text"),
    )


def loss_text(windows: DataFrame) -> DataFrame:
    """``windows`` with ``target``, the text under each one's loss mask, unescaped."""
    spans = F.transform("loss", lambda s: F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"]))
    return windows.withColumn("target", unescaped(F.array_join(spans, "")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the windows, a row each."""
    windows = stored(format_windows(turns), "chat")

    def joined(key: str, value: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("window", key, value.alias("value")))), lambda r: r["value"]), "")

    line = F.concat("role", F.lit("\n"), "text", F.lit("\n"))
    told = read_turns(windows).groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.sha2(joined("place", line), 256).alias("turns_sha256"))
    targets = loss_text(windows).groupBy("conv_id").agg(
        joined("n_repeated", F.col("target")).alias("target"), F.sum(F.length("text")).alias("formatted_chars"))
    return told.join(targets.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "n_turns", "turns_sha256", F.length("target").cast("long").alias("loss_chars"),
        F.sha2("target", 256).alias("loss_sha256"), "formatted_chars")
