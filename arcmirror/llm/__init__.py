"""Training-data operators: tokenization, deduplication, filtering and
scoring of document tables at corpus scale."""

from arcmirror.session import ship_code

ship_code()
