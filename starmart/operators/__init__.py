"""DataFrame operators: cleaning, joins, the sales stage, the star model,
data checks and report datasets."""
