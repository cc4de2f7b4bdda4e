"""Identity and access audit: risky policies, granted actions, shadow admins and the access graph."""

import pytest

from cirrusguard.operators import iam as ops
from cirrusguard.plans import iam as plans
from tests import compare
from tests.builders import policies_frame, policy_row, user_row, users_frame

EXPECTED_SQL = ["iam_audit", "iam_graph_edges", "iam_graph_vertices", "user_actions", "shadow_admins", "iam_summary",
          "shadow_admin_list", "iam_attachments_flat", "iam_inline_policies_flat", "iam_mfa_devices_flat",
          "iam_risk_audit", "escalation_path_detail"]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_expected_sql(spark, table_dir, name):
    df = getattr(plans, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(plans, name.upper() + "_SQL"))


def doc(effect, action, as_object=False, key="Action"):
    statement = {"Effect": effect, key: action}
    import json
    return json.dumps({"Statement": statement if as_object else [statement]})


@pytest.fixture(scope="module")
def findings(spark):
    acct = "222222222222"
    policies = policies_frame(spark, [
        policy_row("PassRolePolicy", "v1", [("v1", doc("Allow", "iam:PassRole"))]),
        policy_row("DenyPassRole", "v1", [("v1", doc("Deny", ["iam:PassRole", "s3:GetObject"]))]),
        policy_row("Wildcard", "v1", [("v1", doc("Allow", "iam:*"))]),
        policy_row("ObjectStatement", "v1", [("v1", doc("Allow", "iam:AddUserToGroup", as_object=True))]),
        policy_row("OldVersionOnly", "v2", [("v1", doc("Allow", "iam:CreateAccessKey")),
                                             ("v2", doc("Allow", "s3:ListBucket"))]),
        policy_row("NotActionOnly", "v1", [("v1", doc("Allow", "iam:PassRole", key="NotAction"))]),
    ])
    users = users_frame(spark, [
        user_row(acct, "nobody"),
        user_row(acct, "admin", ["AdministratorAccess", "PassRolePolicy"]),
        user_row(acct, "denied", ["DenyPassRole"]),
        user_row(acct, "wild", ["Wildcard"]),
        user_row(acct, "object", ["ObjectStatement"]),
        user_row(acct, "old", ["OldVersionOnly"]),
        user_row(acct, "notaction", ["NotActionOnly"]),
        user_row(acct, "case", ["administratoraccess"]),
        user_row(acct, "inline", inline=['{"Statement": [{"Effect": "Allow", "Action": "iam:PutUserPolicy"',
                                         doc("Allow", ["iam:PassRole", "IAM:CreateAccessKey"])]),
        user_row(acct, "repeat", ["IAMFullAccess", "ReadOnly", "IAMFullAccess"]),
    ])
    out = plans.iam_findings(users, policies)
    return {r["user_name"]: r for r in out.collect()}


def test_user_without_policies(findings):
    r = findings["nobody"]
    assert (r["attached_policies"], r["risky_policies_found"], r["risk_level"]) == ("None", "None", "Low")
    assert (r["shadow_admin_risk"], r["escalation_actions"]) == ("No", "None")


def test_high_risk_user_is_never_a_shadow_admin(findings):
    r = findings["admin"]
    assert r["risk_level"] == "HIGH" and r["shadow_admin_risk"] == "No" and r["escalation_actions"] == "None"


def test_deny_counts_as_a_grant(findings):
    assert findings["denied"]["escalation_actions"] == "iam:PassRole"


def test_wildcards_match_nothing(findings):
    assert findings["wild"]["shadow_admin_risk"] == "No"


def test_single_object_statement_is_read(findings):
    assert findings["object"]["escalation_actions"] == "iam:AddUserToGroup"


def test_only_the_default_version_counts(findings):
    assert findings["old"]["shadow_admin_risk"] == "No"


def test_not_action_is_ignored(findings):
    assert findings["notaction"]["shadow_admin_risk"] == "No"


def test_policy_names_are_case_sensitive(findings):
    assert findings["case"]["risk_level"] == "Low"


def test_unreadable_document_does_not_hide_the_others(findings):
    r = findings["inline"]
    assert r["shadow_admin_risk"].startswith("YES") and r["escalation_actions"] == "iam:PassRole"


def test_listing_order_and_repeats_are_kept(findings):
    r = findings["repeat"]
    assert r["attached_policies"] == "IAMFullAccess, ReadOnly, IAMFullAccess"
    assert r["risky_policies_found"] == "IAMFullAccess, IAMFullAccess"


def test_user_and_policy_with_one_name_are_two_vertices(spark):
    users = users_frame(spark, [user_row("333333333333", "Deployer", ["Deployer"])])
    kinds = sorted((r["id"], r["node_type"]) for r in ops.graph_vertices(users).collect())
    assert kinds == [("Deployer", "policy"), ("Deployer", "user")]


def test_action_text_is_kept_exactly(spark):
    from pyspark.sql import functions as F
    from cirrusguard.operators.iam import document_actions
    document = '{"Statement": {"Effect": "Allow", "Action": " iam:PassRole"}}'
    assert spark.range(1).select(document_actions(F.lit(document))).first()[0] == [" iam:PassRole"]
