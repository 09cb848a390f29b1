"""Readers for the lake's tables, its storage layout and its object listing."""
