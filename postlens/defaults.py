"""Study parameters: the communities, year and cut-offs the analysis uses.

Every operator takes these as arguments; the values here are the defaults
the jobs use.
"""

# Communities of the study; names compare exactly, so "jokes" is another community.
STUDY_COMMUNITIES = ("AskReddit", "Jokes", "Showerthoughts")

# The study year, compared with the year a row was filed under.
STUDY_YEAR = 2019

# Placeholder author of posts whose account was removed.
DELETED_AUTHOR = "[deleted]"

# Authors with at least this many posts in a community are treated as bots.
HEAVY_POSTER_LIMIT = 3000

# Score tiers: at most 70, above 70 (top 1%), above 7990 (top 0.1%).
TIER_CUTS = (70, 7990)

# Seeds of the cohort sample and of the train/test split. Different salts keep
# the sampled rows from all landing on one side of the split.
SAMPLE_SALT = "sample:42:"
SPLIT_SALT = "split:42:"

# A post trains the model when the first 8 hex digits of its split hash sort
# below this value, which keeps about 80% of posts.
TRAIN_HASH_BOUND = "cccccccd"

# Working hours are 9:00 to 17:59; working days are Monday (2) to Friday (6).
ACTIVE_HOURS = (9, 17)
WORKING_DAYS = (2, 6)
