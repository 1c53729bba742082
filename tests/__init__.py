"""Tests for the claimflow package."""
