"""Default job settings. Each operator takes the ones it needs as parameters."""

# System prompt for training chats: "You are a doctor with sound medical knowledge."
SYSTEM_PROMPT = "Bạn là một bác sĩ am hiểu kiến thức y tế."

# Length filters: outlier fences are 1.5 * IQR below Q1 and above Q3; answers must have more than 3 words.
IQR_MULTIPLIER = 1.5
SHORT_ANSWER_WORDS = 3

# Chart data: number of histogram bins and density curve points.
HISTOGRAM_BINS = 30
DENSITY_POINTS = 200

# Holdout fractions. Each applies to the rows left by the previous split, so TRAINING_HOLDOUTS gives about 75/15/10.
CLEAN_FIRST_HOLDOUTS = (("val", 0.2),)
MEASURE_FIRST_HOLDOUTS = (("val", 0.1),)
TRAINING_HOLDOUTS = (("test", 0.1), ("val", 0.1667))
SPLIT_SEED = 42

# Training data layout.
MAX_TOKENS = 1024
PACK_GROUP_SIZE = 1000
BATCH_SIZE = 4
BATCHES_PER_STEP = 4
MASKED_BATCH_SIZE = 2
EPOCHS = 3
TRAINING_SEED = 3407
PAD_ID = 0
UNKNOWN_ID = 1
IGNORED_LABEL = -100
TOKEN_BYTES = 8

# Early stopping: number of consecutive evaluations without improvement before a run stops.
PATIENCE = 3

# Checkpoint interval in steps, and number of checkpoints retained per run.
SAVE_STEPS = 50
CHECKPOINT_LIMIT = 2

# Number of sequences per call to a user-supplied model.
MODEL_BATCH_SIZE = 8

# Sampling parameters, and the marker that precedes a reply in decoded text.
MAX_NEW_TOKENS = 512
TEMPERATURE = 0.7
TOP_P = 0.9
REPLY_MARKER = "assistant"
