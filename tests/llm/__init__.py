"""Tests for the training-data operators. All texts, chats and pages in them are synthetic."""
