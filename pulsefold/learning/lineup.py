"""Training functions for the standard classifiers compared in the studies; each takes the training DataFrame."""

from functools import partial

from pulsefold.learning.forest import Forest
from pulsefold.learning.kernel import KernelSvm
from pulsefold.learning.linear import Logistic
from pulsefold.learning.tree import Tree
from pulsefold.learning.voting import NeighbourVote

MODEL_TRAINERS = {
    "logistic": partial(Logistic.fit, c=1.0),
    "forest": partial(Forest.fit, n_trees=400),
    "knn": partial(NeighbourVote.fit, k=5),
    "svm": partial(KernelSvm.fit, gamma=0.1, c=1.0),
    "tree": Tree.fit,
}
