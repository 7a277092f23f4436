"""MLlib classification, regression and clustering models trained on triangle features."""
