"""Lazy DataFrame operators over one long table of all symbols."""
