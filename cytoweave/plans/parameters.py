"""Parameters for the five pipeline stages. Each class validates its fields on construction."""

import warnings
from dataclasses import dataclass

from cytoweave.arguments import require_choice, require_integer, require_number
from cytoweave.operators.leiden import OBJECTIVES
from cytoweave.operators.pca import SOLVERS
from cytoweave.operators.weights import WEIGHT_FUNCTIONS

NORMALIZE_FLAVORS = ("log1pCP10k",)
SELECT_FLAVORS = ("dispersion", "pearson_residuals")
CLUSTER_FLAVORS = ("standard", "configurable")


@dataclass(frozen=True, kw_only=True)
class Normalize:
    """Normalisation parameters. 'log1pCP10k' scales each cell to 10,000 counts and applies ln(1 + x)."""

    flavor: str

    def __post_init__(self):
        require_choice("the normalisation flavor", self.flavor, NORMALIZE_FLAVORS)


@dataclass(frozen=True, kw_only=True)
class Select:
    """Gene selection parameters. 'dispersion' ranks genes on normalised values, 'pearson_residuals' on raw counts."""

    flavor: str
    number_selected: int

    def __post_init__(self):
        require_choice("the selection flavor", self.flavor, SELECT_FLAVORS)
        require_integer("number_selected", self.number_selected, 1)

    def require_genes(self, n_genes: int) -> None:
        if self.number_selected > n_genes:
            raise ValueError(f"cannot select {self.number_selected} of {n_genes} genes")


@dataclass(frozen=True, kw_only=True)
class Pca:
    """PCA parameters. Genes are always centred, and are also scaled if `unit_variance` is set."""

    solver: str
    n_components: int
    seed: int
    unit_variance: bool = False

    def __post_init__(self):
        require_choice("solver", self.solver, SOLVERS)
        require_integer("n_components", self.n_components, 1)
        require_integer("seed", self.seed, 0)


@dataclass(frozen=True, kw_only=True)
class Neighbors:
    """Nearest-neighbour graph parameters.

    `n_neighbors` includes the cell itself. `recall` is the target fraction of true neighbours to find;
    1 gives an exact search.
    """

    n_neighbors: int
    flavor: str
    seed: int
    recall: float = 0.98

    def __post_init__(self):
        require_integer("n_neighbors", self.n_neighbors, 2)
        require_choice("the weight flavor", self.flavor, WEIGHT_FUNCTIONS)
        require_integer("seed", self.seed, 0)
        require_number("recall", self.recall, 0.5, 1)


@dataclass(frozen=True, kw_only=True)
class Cluster:
    """Clustering parameters.

    The 'standard' flavor always optimises 'RBConfiguration'; 'configurable' optimises `objective`.
    If `passes` is None, the objective's default number of passes is used.
    """

    flavor: str
    resolution: float
    seed: int
    objective: str = "RBConfiguration"
    passes: int | None = None

    def __post_init__(self):
        require_choice("the clustering flavor", self.flavor, CLUSTER_FLAVORS)
        require_choice("objective", self.objective, OBJECTIVES)
        require_number("resolution", self.resolution, 0)
        require_integer("seed", self.seed, 0)
        require_integer("passes", 1 if self.passes is None else self.passes, 1)
        if self.effective_objective == "Modularity" and self.resolution != 1:
            warnings.warn(
                f"'Modularity' has no resolution, so {self.resolution} is ignored",
                stacklevel=3,
            )

    @property
    def effective_objective(self) -> str:
        return self.objective if self.flavor == "configurable" else "RBConfiguration"


Parameters = Normalize | Select | Pca | Neighbors | Cluster
