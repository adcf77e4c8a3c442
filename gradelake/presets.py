"""Column names, thresholds and file-name keywords of student-performance data.

Every operator in the library takes column names and limits as arguments; this
module holds the values that describe one student in one subject, so that jobs
and reports agree on them in one place.
"""

from __future__ import annotations

# The 33 attributes of a student record, in the standard header order of the
# landed CSV files (school, demographics, family, habits, absences, grades).
ATTRIBUTES = (
    "school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu",
    "Mjob", "Fjob", "reason", "guardian", "traveltime", "studytime", "failures",
    "schoolsup", "famsup", "paid", "activities", "nursery", "higher", "internet",
    "romantic", "famrel", "freetime", "goout", "Dalc", "Walc", "health",
    "absences", "G1", "G2", "G3",
)

# Attributes that arrive as free text and are parsed to numbers.
MEASURES = ("age", "absences", "G1", "G2", "G3")

# Small integer scales (parent education, travel and study time, past failures,
# family relation, free time, going out, weekday and weekend alcohol, health).
INTEGER_ATTRIBUTES = (
    "Medu", "Fedu", "traveltime", "studytime", "failures",
    "famrel", "freetime", "goout", "Dalc", "Walc", "health",
)

# Nominal and yes/no attributes, kept as text.
TEXT_ATTRIBUTES = tuple(
    c for c in ATTRIBUTES if c not in MEASURES and c not in INTEGER_ATTRIBUTES
)

SUBJECT = "subject"
GRADES = ("G1", "G2", "G3")
FINAL_GRADE = "G3"

# Columns that say where a staged record came from; they are not student data.
PROVENANCE = ("source_file", "line_no", "extracted_at", "loaded_at")

# Scan order of staged records: the earliest landed record comes first.
LOAD_ORDER = ("loaded_at", "source_file", "line_no")
# Scan order of records read straight from landed files.
FILE_ORDER = ("archive", "member", "line_no")


def scan_order(columns) -> tuple[str, ...]:
    """The scan-order columns a table has: load order, else file order."""
    present = set(columns)
    for order in (LOAD_ORDER, FILE_ORDER):
        if all(c in present for c in order):
            return order
    return tuple(c for c in FILE_ORDER if c in present)

# Columns that identify a student record for the uniqueness rule.
STUDENT_KEY = ("school", "sex", "age", "subject", "G1", "G2", "G3", "absences")
STUDENT_KEY_SEPARATOR = "|"
STUDENT_KEY_NULL = "nan"

# Attributes on which a Math record and a Portuguese record are taken to be
# the same student.
MATCH_KEYS = (
    "school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu",
    "Mjob", "Fjob", "reason", "nursery", "internet",
)

SUBJECTS = ("Math", "Portuguese")

# Grade scale and cleaning limits.
GRADE_MIN, GRADE_MAX = 0, 20
CLEAN_AGE_MIN, CLEAN_AGE_MAX = 15, 22
PASS_MARK = 10
HEAVY_ALCOHOL = 3
ALCOHOL_COLUMNS = ("Dalc", "Walc")

# Levels of the study-time scale (1: under 2 hours a week ... 4: over 10).
STUDY_LEVELS = (1, 2, 3, 4)

# Age bands: right-closed intervals over these edges, lowest edge included.
AGE_BAND_EDGES = (14, 16, 18, 22)
AGE_BAND_LABELS = ("15-16", "17-18", "19-22")

# Data-quality limits: age band of the rule, and the largest failed share that
# still passes.
DQ_AGE_MIN, DQ_AGE_MAX = 10, 30
DQ_THRESHOLD = 0.02

# Field values read as missing in landed CSV files.
NULL_TOKENS = ("", "NA", "NaN", "null")

# File-name keywords that label a landed file with its subject.
MATH_KEYWORDS = ("mat", "math", "matematic")
PORTUGUESE_KEYWORDS = ("por", "portug")

# Keywords that pick the staged files of a drop: a common word, then one key
# per subject.
PICK_COMMON_KEYWORD = "student"
PICK_SUBJECT_KEYS = (("Math", "mat"), ("Portuguese", "por"))

# Sections of the daily report, in their order.
REPORT_SECTIONS = (
    "avg_g3_by_school_subject",
    "corr_overall",
    "corr_by_subject",
    "percentiles_g3",
    "top10_g3_by_subject",
)

REPORT_TOP_K = 10
REPORT_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)
KPI_PERCENTILES = (0.10, 0.50, 0.90)
