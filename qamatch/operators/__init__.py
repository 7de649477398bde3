"""DataFrame -> DataFrame operators of the corpus, split, feature and model stages."""
