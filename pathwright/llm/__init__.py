"""Operators for preparing text corpora: tokens, quality rules, duplicates, packing, chat
formatting, secret scans, page extraction and sharding.

``queries`` applies each operator to a folder of tables with production parameters. Nothing
outside this package imports it.
"""
