"""Column lists, tokens and cut-offs of the registry model.

These are parameters of the operators, collected here so a user can swap them.
Values that must match the original model's behaviour are stated plainly, in
their natural order.
"""

from __future__ import annotations

# Label column of the registry: 1 = recurrence, 0 = none; anything else is invalid.
LABEL = "recidiva"
VALID_LABELS = (0, 1)

# Substrings of lower-cased column names that reveal information known only after
# the outcome (dates, follow-up state, survival); such columns are dropped.
LEAKAGE_KEYWORDS = (
    "recid", "muerte", "exitus", "libre", "fecha", "dias",
    "causa", "estado", "f_", "fn", "inicio", "final", "ini_", "visita_",
)

# Administrative and free-text columns, dropped by exact name.
ADMIN_COLUMNS = ("codigo_participante", "usuario_reg1", "comentarios", "ap_comentarios")

# Treatment columns excluded by hand, dropped by exact name.
EXCLUDED_COLUMNS = ("Tratamiento_sistemico", "Tratamiento_RT", "Reseccion_macroscopica_complet")

# Registry bookkeeping columns that are never features.
ID_COLUMN = "record_id"
AUDIT_COLUMNS = ("registered_at",)

# Variables used for the two-cluster features, in this order.
CLUSTER_VARIABLES = (
    "edad", "imc", "valor_de_ca125", "tiempo_qx",
    "perdida_hem_cc", "tamano_tumoral", "n_total_ganCent",
)

# The eight double measures of the registry.
MEASURES = (
    "edad", "imc", "valor_de_ca125", "tiempo_qx", "tiempo_sala",
    "perdida_hem_cc", "tamano_tumoral", "n_total_ganCent",
)

# The seven measures carried by uploaded scoring files.
UPLOAD_MEASURES = CLUSTER_VARIABLES

# Text categories of the registry that become one-hot features.
CATEGORY_COLUMNS = ("centro", "histologia", "grado", "diabetis", "hipertensio")

# Value that stands for a missing measure in the model matrix.
SENTINEL = -1.0

# Cells of an uploaded file that mean "missing", compared after trimming and
# ignoring case; an empty cell is missing as well.
MISSING_TOKENS = ("na", "n/a", "nan", "null", "-")

# A decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Alert rules for uploaded field values.
AGE_FIELDS = ("edat", "age", "edad")
BMI_FIELDS = ("imc", "bmi")
AGE_ALERT_ABOVE = 80.0
BMI_CRITICAL_FROM = 30.0
BMI_WARNING_FROM = 25.0
POSITIVE_TOKENS = ("sí", "si", "true", "positivo", "positiu")
NEGATIVE_TOKENS = ("no", "false", "negativo", "negatiu")

# Yes tokens for the modifiable-factor flags (lower-cased, not trimmed).
YES_TOKENS = ("si", "sí", "true", "1", "1.0")
OBESITY_BMI_FROM = 30.0

# Risk bands: high from 0.6, intermediate from 0.4, otherwise low.
BAND_CUTS = (0.4, 0.6)

# Follow-up plan of each band: review interval in months, urgent referral,
# tumour board, specialist follow-up.
CARE_PLANS = (
    ("high", 3, True, True, False),
    ("intermediate", 6, False, False, True),
    ("low", 12, False, False, False),
)
# Every patient gets the same list of recommended diagnostic tests, in this order.
DIAGNOSTIC_TESTS = (
    "transvaginal_ultrasound", "endometrial_biopsy", "pelvic_mri",
    "thoracoabdominal_ct", "full_pathology_study",
)

# Training settings of the original model.
TEST_SIZE = 0.2
SPLIT_SEED = 73
CV_FOLDS = 5
CV_REPEATS = 10
CORR_THRESHOLD = 0.95
N_CLUSTERS = 2
KMEANS_RESTARTS = 10
KMEANS_SEED = 42
KMEANS_MAX_ITER = 300
LEARNING_RATE = 0.01
MAX_DEPTH = 3
SUBSAMPLE = 0.8
COLSAMPLE = 0.8
MAX_ROUNDS = 3000
PATIENCE = 50
BOOST_SEED = 73
CALIBRATION_FOLDS = 5
SENSITIVITY_TARGET = 0.9
THRESHOLD_STEPS = 200
SENSITIVITY_EPS = 1e-9
DEFAULT_THRESHOLD = 0.5
CALIBRATION_BINS = 10
SHAP_TOP = 20
