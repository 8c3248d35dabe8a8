"""Reusable DataFrame-to-DataFrame operators (cleaning, ranking, binning, merging)."""
