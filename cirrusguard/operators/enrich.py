"""Text enrichment: explanation prompts for audited identities and calls to a caller-supplied text model.

The model is any picklable function ``generate(prompt: str) -> str``; nothing here talks to a network service
itself.  Calls are side effects that Spark may repeat when a task is retried, so:

* prompts are de-duplicated first, and each distinct prompt is sent once per successful task;
* the number of concurrent callers is capped by the number of partitions, and each caller waits
  ``min_interval`` seconds between calls;
* a failing call becomes a NULL reply with its error text instead of failing the job;
* callers should write the replies (``plans.enrich``) before using them more than once.
"""

from __future__ import annotations

import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cirrusguard.operators.risk import ALL_CLEAR, key_finding_array
from cirrusguard.session import materialize

PROMPT_EXPLAIN = ("Explain to a beginner, in 2 to 3 sentences, the security risk of this cloud identity. "
                  "User: %s. Attached policies: %s. High-risk policies found: %s. Risk level: %s.")
PROMPT_FIX = " Then suggest exactly one remediation step."


def explanation_prompts(audit: DataFrame, style: str = "explain") -> DataFrame:
    """Add ``prompt`` to IAM audit rows; style 'fix' also asks for one remediation step."""
    if style not in ("explain", "fix"):
        raise ValueError("style must be 'explain' or 'fix'")
    text = F.format_string(PROMPT_EXPLAIN, F.col("user_name"), F.col("attached_policies"),
                           F.col("risky_policies_found"), F.col("risk_level"))
    if style == "fix":
        text = F.concat(text, F.lit(PROMPT_FIX))
    return audit.withColumn("prompt", text)


def generate_replies(prompts: DataFrame, generate, min_interval: float = 0.0, max_callers: int = 8) -> DataFrame:
    """Distinct ``prompt`` values -> (prompt, reply, error).  Replies are stripped of surrounding blanks."""
    distinct = prompts.select("prompt").distinct()
    callers = distinct.repartition(max_callers, "prompt")

    def call(batches):
        last = None
        for pdf in batches:
            replies, errors = [], []
            for prompt in pdf["prompt"]:
                if last is not None and min_interval > 0:
                    wait = min_interval - (time.monotonic() - last)
                    if wait > 0:
                        time.sleep(wait)
                last = time.monotonic()
                try:
                    replies.append(str(generate(prompt)).strip())
                    errors.append(None)
                except Exception as exc:
                    replies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt": pdf["prompt"], "reply": replies, "error": errors})

    return callers.mapInPandas(call, schema="prompt string, reply string, error string")


def explain_findings(findings: DataFrame, generate, min_interval: float = 0.0, max_callers: int = 8) -> DataFrame:
    """Attach ``ai_explanation`` (the stripped reply) and ``explanation_error`` to rows that have a ``prompt``."""
    replies = generate_replies(findings, generate, min_interval, max_callers)
    return (findings.join(replies, "prompt", "left")
            .withColumnRenamed("reply", "ai_explanation").withColumnRenamed("error", "explanation_error"))


BRIEFING = ("Write a professional executive summary of 4 to 6 sentences for non-technical readers about the security of "
            "one cloud account. Its key findings are:\n")


def briefings(overview: DataFrame, generate, min_interval: float = 0.0, max_callers: int = 8) -> DataFrame:
    """Per account of the overview: the number of key findings and a summary of them by the text model.

    ``status`` is 'clear' without findings (a fixed text, no call), 'written', or 'unavailable' when the call failed;
    the summary then holds the error, and other accounts are not affected."""
    texts = F.transform(key_finding_array(), lambda k: k["finding"])
    asked = overview.select("account_id", F.size(texts).cast("bigint").alias("findings"),
                            F.when(F.size(texts) > 0, F.concat(F.lit(BRIEFING), F.array_join(texts, "\n"))).alias("prompt"))
    asked = materialize(asked, "briefing_prompts")
    replies = materialize(generate_replies(asked.where("prompt IS NOT NULL"), generate, min_interval, max_callers),
                          "briefing_replies")
    return asked.join(replies, "prompt", "left").select(
        "account_id", "findings",
        F.when(F.col("prompt").isNull(), "clear").when(F.col("error").isNull(), "written")
        .otherwise("unavailable").alias("status"),
        "prompt",
        F.when(F.col("prompt").isNull(), F.lit(ALL_CLEAR)).when(F.col("error").isNull(), F.col("reply"))
        .otherwise(F.concat(F.lit("Executive summary unavailable: "), F.col("error"))).alias("summary"))
