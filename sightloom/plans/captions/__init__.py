"""Image captioning: dataset preparation, training, evaluation and inference."""
