"""Operations on text corpora: deduplication, filtering, search and tokenisation of training data."""
