"""Detection constants: names, actions, ports and weights the rules match against.

Every analysis takes these as overridable defaults, so a team can extend a list without changing code.
"""

# Managed policies that make a user high-risk when attached, matched by exact name.
HIGH_RISK_POLICIES = ("AdministratorAccess", "IAMFullAccess", "PowerUserAccess")

# Identity actions that allow privilege escalation, matched exactly and case-sensitively.
ESCALATION_ACTIONS = (
    "iam:AddUserToGroup",
    "iam:AttachRolePolicy",
    "iam:AttachUserPolicy",
    "iam:CreateAccessKey",
    "iam:CreateLoginProfile",
    "iam:CreatePolicyVersion",
    "iam:PassRole",
    "iam:PutRolePolicy",
    "iam:PutUserPolicy",
    "iam:SetDefaultPolicyVersion",
    "iam:UpdateAssumeRolePolicy",
    "iam:UpdateLoginProfile",
)

# Service ports that must never be reachable from the whole internet: port and service name.
DANGEROUS_PORTS = (
    (22, "SSH"),
    (23, "Telnet"),
    (3389, "RDP"),
    (3306, "MySQL"),
    (5432, "PostgreSQL"),
    (27017, "MongoDB"),
    (6379, "Redis"),
)

WORLD_CIDR = "0.0.0.0/0"

# Grantee URI fragments that make a bucket ACL grant public.
PUBLIC_GRANTEES = ("AllUsers", "AuthenticatedUsers")

# Brute force: at least this many console logins of one user within this many seconds.
BRUTE_FORCE_WINDOW_SECONDS = 120
BRUTE_FORCE_MIN_EVENTS = 3
CONSOLE_LOGIN = "ConsoleLogin"

# Rows (current plus previous) summed into an event's recent failure count.
RECENT_FAILED_ROWS = 5

# Isolation forest defaults.
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_SEED = 42
CONTAMINATION = 0.05

# Flow logs: a source rejected at least this often is a likely port scanner.
SCANNER_MIN_REJECTS = 5
FLOW_MIN_TOKENS = 13

# Trust score deductions and level cut-offs.
TRUST_RISKY_POLICY = 40
TRUST_NO_MFA = 30
TRUST_BRUTE_FORCE = 20
TRUST_TRUSTED_MIN = 70
TRUST_CAUTION_MIN = 40

# Weights of each finding count in the overall account risk score (capped at 100).
RISK_WEIGHTS = (
    ("brute_force_events", 15),
    ("high_risk_users", 20),
    ("shadow_admins", 15),
    ("exposed_buckets", 15),
    ("open_port_findings", 10),
    ("untrusted_users", 15),
    ("no_mfa_users", 5),
)

# Weights of the simpler unified score (capped at 100).
UNIFIED_WEIGHTS = (("high_risk_users", 40), ("brute_force_events", 15))

# Login classifier.
CLASSIFIER_TREES = 100
CLASSIFIER_MAX_DEPTH = 30
CLASSIFIER_FEATURES_PER_SPLIT = "2"
CLASSIFIER_SEED = 42
TEST_SHARE = 0.2
