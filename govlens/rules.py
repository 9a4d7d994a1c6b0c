"""Rule tables: name patterns, privileged roles, grade bands, masks, priorities.

These are parameters of the assessment. Callers may pass their own versions
to the operators that use them; the defaults below define the standard
assessment.
"""

from __future__ import annotations

# Personal-data categories matched against lower-cased column names, in match
# order; the first pattern found anywhere in the name wins. `[._]?` allows an
# optional dot or underscore between word parts, and `\b` is a regex word
# boundary (so `_` counts as part of a word).
PII_NAME_PATTERNS: list[tuple[str, str]] = [
    ("Email", r"e[._]?mail"),
    ("Phone", r"phone|mobile|cell|fax"),
    ("SSN / SIN", r"ssn|social[._]?sec|sin\b"),
    ("Date of Birth", r"\bdob\b|birth[._]?date|date[._]?birth|birthdate"),
    ("Address", r"\baddress\b|street|postal|zip[._]?code"),
    ("Payment Card", r"credit[._]?card|card[._]?num|cvv\b|ccn\b|\bpan\b"),
    ("Government ID", r"passport|drivers?[._]?lic|nat[._]?id|national[._]?id"),
    ("IP Address", r"\bip[._]?addr"),
    ("Financial", r"salary|income|wage|compensation"),
    ("Bank Account", r"account[._]?num|bank[._]?acct|routing|iban|swift"),
    ("Tax ID", r"\btin\b|\bein\b|tax[._]?id"),
    ("Health", r"diagnos|medical[._]?rec|patient[._]?id|health[._]?id|prescription"),
]

# Roles whose holders are counted as privileged administrators.
PRIVILEGED_ROLES: list[str] = ["ACCOUNTADMIN", "SECURITYADMIN", "SYSADMIN", "ORGADMIN"]

# Policy kinds that count as governance coverage of a table or column.
COVERAGE_POLICY_KINDS: list[str] = [
    "MASKING_POLICY", "ROW_ACCESS_POLICY", "PROJECTION_POLICY",
    "AGGREGATION_POLICY", "JOIN_POLICY",
]

# Letter grade bands: minimum total score for each grade, best first.
GRADE_BANDS: list[tuple[str, float]] = [("A", 90.0), ("B", 75.0), ("C", 60.0), ("D", 40.0)]
LOWEST_GRADE = "F"

# Pillar status bands on a 0-25 pillar score.
PILLAR_STATUS_BANDS: list[tuple[str, float]] = [("good", 20.0), ("ok", 12.0)]
LOWEST_PILLAR_STATUS = "bad"

# Remediation priority of an unmasked column by its category; unknown
# categories are MEDIUM.
CATEGORY_PRIORITY: dict[str, str] = {
    "Email": "HIGH",
    "Phone": "MEDIUM",
    "SSN / SIN": "HIGH",
    "Date of Birth": "MEDIUM",
    "Address": "LOW",
    "Payment Card": "HIGH",
    "Government ID": "HIGH",
    "IP Address": "LOW",
    "Financial": "MEDIUM",
    "Bank Account": "HIGH",
    "Tax ID": "HIGH",
    "Health": "HIGH",
}
DEFAULT_PRIORITY = "MEDIUM"
PRIORITY_ORDER: list[str] = ["HIGH", "MEDIUM", "LOW"]

# Roles that see plain values under the category masks.
CATEGORY_MASK_EXEMPT_ROLES: list[str] = ["ACCOUNTADMIN", "SYSADMIN"]

# Roles allowed to see values under attached masking policies; the card
# policy is narrower than the others.
POLICY_ALLOWED_ROLES_DEFAULT: list[str] = ["ACCOUNTADMIN", "SECURITYADMIN", "HR_ADMIN"]
POLICY_ALLOWED_ROLES: dict[str, list[str]] = {
    "MP_PAN_FIN": ["ACCOUNTADMIN", "SECURITYADMIN"],
}
POLICY_STRING_MASK = "***MASKED***"

# Tag-based redaction: the tag, the exempt roles and the replacement text.
SENSITIVITY_TAG = ("GOVERNANCE_DB", "TAGS", "SENSITIVITY")
PII_TYPE_TAG = ("GOVERNANCE_DB", "TAGS", "PII_TYPE")
TAG_MASK_EXEMPT_ROLES: list[str] = ["ACCOUNTADMIN", "SECURITYADMIN"]
TAG_REDACTION = "***REDACTED***"

# Allowed values of the sensitivity tag, and the categories tagged RESTRICTED.
SENSITIVITY_VALUES: list[str] = ["PUBLIC", "INTERNAL", "CONFIDENTIAL", "RESTRICTED"]
RESTRICTED_CATEGORIES: list[str] = ["SSN / SIN", "Payment Card", "Health", "Bank Account"]

# Name fragments that make a column sensitive-looking for the masking-gap
# check (matched ignoring case anywhere in the name).
MASKING_GAP_KEYWORDS: list[str] = ["SSN", "EMAIL", "PHONE", "SALARY", "PAN", "CARD"]

# Contact purposes kept as given; anything else becomes STEWARD.
CONTACT_PURPOSES: list[str] = ["ACCESS_APPROVAL", "SECURITY_COMPLIANCE", "SUPPORT"]
DEFAULT_CONTACT_PURPOSE = "STEWARD"

# Lineage walk limits.
LINEAGE_MIN_DISTANCE = 1
LINEAGE_MAX_DISTANCE = 5

# Access audit defaults: look-back days, the accepted range, list caps and
# the off-hours definition (hour < start or hour >= end, UTC wall clock).
DEFAULT_LOOKBACK_DAYS = 7
MAX_LOOKBACK_DAYS = 365
TOP_READERS_LIMIT = 20
TOP_OBJECTS_LIMIT = 25
TOP_MODIFIED_LIMIT = 25
OFF_HOURS_LIMIT = 50
PUBLIC_GRANTS_LIMIT = 100
OFF_HOURS_BEFORE = 6
OFF_HOURS_FROM = 22

# Replacement role proposed for surplus administrators, and the threshold
# above which administrators are considered too many.
LIMITED_ROLE_SUFFIX = "_LIMITED"
MAX_HEALTHY_ADMINS = 3
MAX_HEALTHY_PUBLIC_GRANTS = 5

# Documentation threshold (percent) under which a table needs a fix.
UNDERDOCUMENTED_BELOW = 50.0

# Data-quality metrics evaluated on governed tables.
STANDARD_METRICS: list[str] = [
    "NULL_COUNT", "NULL_PERCENT", "DUPLICATE_COUNT", "UNIQUE_COUNT", "ROW_COUNT", "FRESHNESS",
]
