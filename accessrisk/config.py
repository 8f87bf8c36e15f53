"""Rule tables and defaults of the audit pipeline.

Every value here is part of the scoring policy: changing one changes results.
They are kept together, in plain order, so a policy review reads one file.
"""

from __future__ import annotations

import datetime as _dt

# Required input columns of the raw access log and the user directory.
REQUIRED_LOG_COLUMNS = (
    "timestamp", "user_id", "username", "action", "resource",
    "resource_sensitivity", "status", "source_ip", "time_classification",
)
REQUIRED_PROFILE_COLUMNS = (
    "user_id", "username", "department", "job_title", "privilege_level",
    "systems_access", "last_login", "days_inactive", "is_active", "hire_date",
)
PROFILE_COLUMNS = (
    "user_id", "username", "email", "department", "job_title", "privilege_level",
    "systems_access", "last_login", "days_inactive", "is_active", "hire_date",
)

# Category columns that are lower-cased and stripped of white space on ingest.
CLEANED_LOG_COLUMNS = ("action", "resource_sensitivity", "status", "time_classification")

# Ordinal encodings: label -> score, and the score given to NULL or unknown labels.
SENSITIVITY_SCORES = {"low": 1, "medium": 2, "high": 3, "restricted": 4}
SENSITIVITY_DEFAULT = 2
TIME_RISK_SCORES = {"business_hours": 0, "weekend": 1, "unusual_hours": 2, "night": 3}
TIME_RISK_DEFAULT = 0
ACTION_RISK_SCORES = {
    "login": 1, "api_call": 1, "file_access": 2, "sql_query": 2,
    "admin_operation": 3, "export_data": 4,
}
ACTION_RISK_DEFAULT = 1

OFFHOURS_CLASSES = ("night", "unusual_hours")
STALE_AFTER_DAYS = 30
THIN_HISTORY_EVENTS = 5
SENSITIVE_SCORE = 3

# Department usual-systems lists (case-sensitive); every listed department
# also allows File_Share. Departments not listed have no list.
DEPARTMENT_SYSTEMS = {
    "HR": ("HRIS", "Email_Archive"),
    "Finance": ("GL_System", "BI_Tool", "Email_Archive"),
    "Engineering": ("PROD_DB", "Admin_Console", "Data_Lake"),
    "IT": ("Admin_Console", "SIEM", "PROD_DB"),
    "Sales": ("Customer_Vault", "BI_Tool", "Email_Archive"),
    "Marketing": ("BI_Tool", "Customer_Vault", "Email_Archive"),
    "Security": ("SIEM", "Admin_Console", "Data_Lake"),
    "Compliance": ("Data_Lake", "BI_Tool", "HRIS", "GL_System"),
    "Legal": ("Email_Archive", "Data_Lake"),
    "Operations": ("PROD_DB", "Data_Lake", "BI_Tool"),
    "Support": ("Customer_Vault", "Email_Archive"),
    "Executive": ("BI_Tool", "GL_System", "HRIS", "Email_Archive"),
}
ALWAYS_ALLOWED_SYSTEM = "File_Share"
ADMIN_PRIVILEGES = ("admin", "power-user")

# Model input: the fifteen features in model order.
FEATURE_COLUMNS = (
    "sensitivity_score", "time_risk_score", "action_risk_score",
    "is_offhours", "is_export", "is_failure",
    "offhours_deviation", "export_deviation", "failure_deviation",
    "sensitivity_above_base", "is_first_time_resource", "cross_dept_access",
    "priv_mismatch", "admin_op_by_nonadmin", "stale_account_active",
)

# Defaults used when a user's habit rate is unknown.
DEFAULT_PCT_OFFHOURS = 0.25
DEFAULT_PCT_EXPORT = 0.15
DEFAULT_PCT_FAILURE = 0.05
DEFAULT_MEAN_SENSITIVITY = 2.0

# Risk calibration and bands.
RISK_POWER = 2.5
ROUTINE_CAP = 45.0
ANOMALY_THRESHOLD = 40.0
SEVERITY_BANDS = (("CRITICAL", 80.0), ("HIGH", 60.0), ("MEDIUM", 40.0))
SEVERITY_LOW = "LOW"
SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Rule boosts, in points added to the base risk.
BOOST_OFFHOURS_SENSITIVE_EXPORT = 20.0
BOOST_STALE_EXPORT_OR_ADMIN = 15.0
BOOST_ADMIN_BY_NONADMIN = 12.0
BOOST_FAILURE = 10.0
BOOST_FIRST_TIME_SENSITIVE = 10.0
BOOST_CROSS_DEPT_SENSITIVE = 8.0
BOOST_PRIV_MISMATCH = 8.0

# Evaluation.
DEFAULT_THRESHOLD = 40
SWEEP_THRESHOLDS = tuple(range(20, 81, 5))
TARGET_PRECISION = 0.75
TARGET_RECALL = 0.70
TARGET_F1 = 0.72

# Recommended action per severity; any other severity gets MONITOR_FALLBACK.
RECOMMENDATIONS = {
    "CRITICAL": "BLOCK + IMMEDIATE INVESTIGATION + escalate to CISO",
    "HIGH": "INVESTIGATE within 4 hours + verify with manager",
    "MEDIUM": "REVIEW in next analyst triage cycle (within 24 hrs)",
    "LOW": "MONITOR — log for audit trail, no immediate action",
}
MONITOR_FALLBACK = "MONITOR"

# Response deadline per DLP verdict.
DLP_SLA = {
    "BLOCK": "Immediate",
    "QUARANTINE": "< 4 hours",
    "MONITOR": "< 24 hours",
    "ALLOW": "No action",
}

# Text of the explanation signals, in output order. Placeholders are filled
# from the event: {tc} time class with spaces, {p} a percentage with no
# decimals, {x} a level difference with one decimal.
SIGNAL_OFFHOURS_LONG = ("Accessed during {tc} — this user only works off-hours {p}% of the time, "
                        "making this highly unusual")
SIGNAL_OFFHOURS_SHORT = "Access during {tc}"
SIGNAL_EXPORT_LONG = "Data export by a user who rarely exports (historical export rate: {p}%)"
SIGNAL_EXPORT_SHORT = "Data export action"
SIGNAL_SENSITIVE_TARGET = "Target resource '{resource}' is classified {label}-sensitivity"
SIGNAL_ABOVE_BASE = "Accessing data {x} sensitivity levels above this user's typical access level"
SIGNAL_FIRST_TIME = "First time this user has ever accessed '{resource}'"
SIGNAL_PRIV_MISMATCH = "Privilege mismatch: '{privilege}'-tier user accessing {label}-sensitivity data"
SIGNAL_ADMIN_NONADMIN = "Administrative operation performed by non-admin account (privilege: {privilege})"
SIGNAL_CROSS_DEPT = ("Cross-department access: {department} user accessing '{resource}', "
                     "which is outside their department's typical systems")
SIGNAL_STALE = ("Account was inactive for {days} days before this access "
                "(dormant account reactivation risk)")
SIGNAL_FAILURE = "Access attempt failed — possible credential probing or unauthorized access attempt"
SIGNAL_FALLBACK = ("Statistical deviation from established behavioral pattern "
                   "(Isolation Forest model detected unusual combination of features)")

# Prompt header for the analyst-model export.
PROMPT_HEADER = ("You are a senior cybersecurity analyst. Write a concise 2-3 sentence incident "
                 "narrative for the following data access event, explaining the risk to a "
                 "non-technical manager. End with a clear recommended action.")

# Defaults of the jobs' clock parameters, so reruns are repeatable.
DEFAULT_AS_OF = _dt.date(2026, 3, 1)
DEFAULT_EVALUATED_AT = _dt.datetime(2026, 3, 1, 0, 0, 0)
DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_MODEL_ID = "iforest-2026-02"

# Isolation forest defaults.
N_ESTIMATORS = 200
MAX_SAMPLES = 256
CONTAMINATION = 0.10
SEED = 42
EULER_GAMMA = 0.5772156649
