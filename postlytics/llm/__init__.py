"""Operations for preparing text corpora: deduplication, filtering, mixing, sharding, encoding and archiving."""
