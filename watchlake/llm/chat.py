"""Chat formatting: one training example for every reply of the assistant.

Each assistant turn becomes an example of its own: all turns before it are context, and only
the reply counts for the loss. Turns after the last reply go into a last example in which
nothing is trained, so that the output holds every turn. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.session import fresh_dir

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
#: Beginnings of control strings, those of other common templates included, and the
#: backslashes that keep a text's own apart from them.
CONTROL = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash into every control string of a text, after those it has already."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2")


def format_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, prompt, reply, formatted_chars) from (conv_id, turn, role, text).

    A formatted text is ``prompt`` followed by ``reply``; the loss mask is the reply, without
    its end mark. ``reply`` is NULL in an example for turns that no assistant turn follows.
    NULL roles and texts are empty. Turns with the same number follow by role and text, those
    without a number come first, and a NULL conv_id is one conversation.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    marked = turns.select(
        "conv_id", F.struct("turn", blank("role").alias("role"), blank("text").alias("text"),
                            F.concat(F.lit(START), escape(blank("role")), F.lit(MIDDLE)).alias("head"),
                            escape(blank("text")).alias("body")).alias("turn"))
    talks = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    size = F.size("turns")
    places = F.filter(F.sequence(F.lit(1), size),
                      lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == size))
    at = F.element_at("turns", F.col("place"))
    trained = at["role"] == "assistant"
    before = F.slice("turns", F.lit(1), F.col("place") - trained.cast("int"))
    context = F.array_join(F.transform(before, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    examples = talks.select("conv_id", "turns", F.posexplode(places).alias("example", "place")).select(
        "conv_id", "example", F.concat(context, F.when(trained, at["head"]).otherwise("")).alias("prompt"),
        F.when(trained, at["body"]).alias("reply"))
    end = F.when(F.col("reply").isNotNull(), len(END)).otherwise(0)
    chars = F.length("prompt") + F.coalesce(F.length("reply"), F.lit(0)) + end
    return examples.withColumn("formatted_chars", chars.cast("bigint"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted text."""
    parts = F.slice(F.split(text, r"<\|turn\|>"), F.lit(2), F.lit(2 ** 31 - 2))
    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        body = F.substr(part, F.length(role) + len(MIDDLE) + 1)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(body, F.lit(1), F.length(body) - len(END))).alias("text"))
    return F.transform(parts, turn)


def summarise(examples: DataFrame) -> DataFrame:
    """What formatted examples hold, for each conversation: number and digest of its turns, length
    and digest of all text under the loss mask, and the length of all examples."""
    whole = F.concat("prompt", F.when(F.col("reply").isNull(), F.lit("")).otherwise(F.concat("reply", F.lit(END))))
    row = F.struct("example", unescape(F.col("reply")).alias("reply"))
    talks = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("last"), F.sort_array(F.collect_list(row)).alias("replies"),
        F.sum("formatted_chars").alias("formatted_chars"))
    talks = talks.select("conv_id", "formatted_chars", read_turns(F.col("last")).alias("turns"),
                         F.array_join(F.col("replies.reply"), "").alias("loss"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                        F.sha2(text, 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
                        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations, write the examples, and summarise what was written."""
    spark = turns.sparkSession
    examples, path = format_examples(turns), fresh_dir(turns.sparkSession, "chat")
    examples.write.option("compression", "zstd").parquet(path)
    return summarise(spark.read.schema(examples.schema).parquet(path))
