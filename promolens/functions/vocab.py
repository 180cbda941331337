"""Fixed vocabularies and bin edges of the offer test.

Codes are 1-based. Bins are open on the left and closed on the right, as
``(lo, hi]``; a value outside every bin gets no bin.
"""

# The four event labels of the log, exactly as delivered when clean.
EVENT_RECEIVED = "offer received"
EVENT_VIEWED = "offer viewed"
EVENT_COMPLETED = "offer completed"
EVENT_TRANSACTION = "transaction"
EVENT_LABELS = [EVENT_RECEIVED, EVENT_VIEWED, EVENT_COMPLETED, EVENT_TRANSACTION]

# Response codes used in the fact table: 1 completed, 2 viewed.
EVENT_CODES = [(1, "completed"), (2, "viewed")]
EVENT_CODE_OF_LABEL = {EVENT_COMPLETED: 1, EVENT_VIEWED: 2}

# Offer types: 1 bogo, 2 discount, 3 informational.
OFFER_TYPES = [(1, "bogo"), (2, "discount"), (3, "informational")]

# Genders: 1 F, 2 M, 3 O.
GENDERS = [(1, "F"), (2, "M"), (3, "O")]

# Offer channels, each turned into a 0/1 flag column.
CHANNELS = ["web", "email", "social", "mobile"]

# Age groups over whole years: (17, 22], (22, 35], (35, 60], (60, 103].
AGE_EDGES = [17, 22, 35, 60, 103]
AGE_GROUPS = [(1, "teenager"), (2, "young-adult"), (3, "adult"), (4, "elderly")]

# Income ranges over whole currency units: (29999, 60000], (60000, 90000], (90000, 120001].
INCOME_EDGES = [29999, 60000, 90000, 120001]
INCOME_RANGES = [(1, "average"), (2, "above-average"), (3, "high")]

# Membership tenure in days up to the as-of date: (390, 1000], (1000, 1600], (1600, 2500].
TENURE_EDGES = [390, 1000, 1600, 2500]
MEMBER_TYPES = [(1, "new"), (2, "regular"), (3, "loyal")]

# Age value that stands for "unknown" in delivered profiles.
AGE_UNKNOWN = 118

# Start of the offer test; event ``time`` counts whole hours from here.
TEST_START = "2019-09-02 00:00:00+00:00"
TEST_HOURS = 720
