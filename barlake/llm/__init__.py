"""Operations for preparing training text: deduplication, filtering, privacy, tokenisation and packing."""
