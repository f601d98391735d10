"""Jobs that prepare training text: cleaning, screening, deduplication, formatting,
counting and packing of documents, each an operator on DataFrames."""
