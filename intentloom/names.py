"""Column names, split names and defaults shared by every job."""

TEXT = "instruction"
LABEL = "intent"
ROW_ID = "row_id"
BATCH_ID = "batch_id"
SPLIT = "split_name"

LABEL_ID = "label_id"
ACTUAL_ID = "actual_id"
PREDICTED_ID = "predicted_id"

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)

MESSAGE_SCHEMA = f"{TEXT} string, {LABEL} string"

MISSING_COLUMN = "missing_column"

SEED = 42
