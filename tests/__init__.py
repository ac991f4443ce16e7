"""Test suite for pulsefold."""
