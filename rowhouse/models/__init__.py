"""Models trained on the posts of a loaded dataset.

Supervised models train on questions asked before a cutoff date and score the later ones, so the
labels of scored questions never leak into training.
"""
