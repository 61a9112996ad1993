"""Whole jobs: the monthly report run, history merges and landed-file ingests."""
