"""Tests for the corpus operators. All texts, pages and chats built by these tests are synthetic."""
