"""Classification of labelled vectors: preprocessing, kernel width selection, single SVMs and weighted ensembles."""
