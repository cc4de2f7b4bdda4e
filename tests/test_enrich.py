"""Explanation prompts and paced calls to a caller-supplied text model."""

import pytest

from cirrusguard.operators import enrich as ops
from cirrusguard.operators import iam as iam_ops
from cirrusguard.plans import enrich
from cirrusguard.sources import tables
from tests import compare


def test_prompts_match_expected_sql(spark, table_dir):
    compare.assert_same(enrich.explanation_prompts(spark, table_dir), compare.duck(table_dir),
                        enrich.EXPLANATION_PROMPTS_SQL)


def echo_model(prompt):
    if "Risk level: HIGH" in prompt:
        raise RuntimeError("refused")
    return "   short answer   "


def test_replies_are_stripped_and_errors_kept(spark, data_root):
    audit = iam_ops.iam_audit(tables.iam_users(spark, f"{data_root}/sf0.001"))
    fix = ops.explanation_prompts(audit, "fix")
    assert all(r["prompt"].endswith(ops.PROMPT_FIX) for r in fix.collect())
    out = ops.explain_findings(fix, echo_model, max_callers=2).collect()
    for r in out:
        for value in (r["user_name"], r["attached_policies"], r["risky_policies_found"], r["risk_level"]):
            assert value in r["prompt"]
        if r["risk_level"] == "HIGH":
            assert r["ai_explanation"] is None and "refused" in r["explanation_error"]
        else:
            assert r["ai_explanation"] == "short answer"


def test_unknown_style_is_rejected(spark, data_root):
    audit = iam_ops.iam_audit(tables.iam_users(spark, f"{data_root}/sf0.001"))
    with pytest.raises(ValueError):
        ops.explanation_prompts(audit, "poem")
