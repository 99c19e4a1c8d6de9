"""Patent-based company evaluation: industry benchmarks, scorecards and rankings."""
