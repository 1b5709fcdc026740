"""Fixed values shared by every job."""

# The 15 label codes in model output order (index 0 to 14), as the serving
# configuration lists them.
CODES = ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L", "M", "N", "Z"]

# The indicator columns of the raw export: one per code except K.
INDICATOR_COLUMNS = ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "L", "M", "N", "Z"]

# Columns of the raw corpus export, in order.
CORPUS_TEXT_COLUMNS = ["Title", "abstractText", "meshMajor", "pmid", "meshid", "meshroot"]

TEXT_COL = "abstractText"
LABEL_LIST_COL = "meshroot"
ID_COL = "row_id"

PAD, UNK, CLS, SEP, MASK = "[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"
