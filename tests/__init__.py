"""Tests of the reelstat library."""
