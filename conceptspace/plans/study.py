"""How the topics of wiki category exports relate, as staged Spark jobs.

Stages (each written once to a store folder and read back by later jobs):

    exports -> corpus -> normalized corpus -> concept model (m terms, k concepts)

The store lives under the session's checkpoint directory, keyed by the input
folder and its file sizes and modification times, so query jobs reuse a
fitted model instead of refitting, and a saved stage is never rewritten.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptspace.functions.text import wiki_plain_text
from conceptspace.model import ConceptModel
from conceptspace.operators.corpus import build_corpus, compose_text
from conceptspace.operators.normalize import normalize_documents
from conceptspace.operators.weighting import term_counts
from conceptspace.session import checkpoint_root, file_system, path_exists, rename_path, ship_package, spread
from conceptspace.sources.tables import Lexicons, read_table, table_path

_OPEN: dict[tuple, "Study"] = {}


def _file_stamps(spark: SparkSession, path: str) -> list[str]:
    """(name, size, modification time) of every file under ``path``."""
    out = []
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(out)


_CODE_STAMP: list[str] = []


def _code_stamp() -> str:
    """Hash of this package's source, so stored stages never outlive the code that built them."""
    if not _CODE_STAMP:
        h = hashlib.sha1()
        pkg = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for root, _, files in sorted(os.walk(pkg)):
            for f in sorted(files):
                if f.endswith(".py"):
                    with open(os.path.join(root, f), "rb") as fh:
                        h.update(f.encode() + fh.read())
        _CODE_STAMP.append(h.hexdigest())
    return _CODE_STAMP[0]


def _input_signature(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A key for the stored stages: the code version, the input folder and its files' sizes and stamps."""
    h = hashlib.sha1(data_dir.encode())
    h.update(_code_stamp().encode())
    for name in names:
        h.update(name.encode())
        for stamp in _file_stamps(spark, table_path(data_dir, name)):
            h.update(stamp.encode())
    return h.hexdigest()[:16]


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a finished copy is there; return the stored table."""
    spark = df.sparkSession
    if not path_exists(spark, path):
        tmp = f"{path}.writing-{os.urandom(6).hex()}"
        df.write.parquet(tmp)
        if not rename_path(spark, tmp, path) and not path_exists(spark, path):
            raise OSError(f"could not publish {tmp} as {path}")
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Settings:
    """What a study covers, how its texts become terms and how large its model is.

    ``categories`` are the exports to take (default: all). Without ``keep_tail``, text after the last clause delimiter is
    dropped. ``tag_map`` holds (tag, word class) pairs that replace the usual ones. With ``clean_markup``, page bodies are
    freed of wiki and HTML markup first.
    """

    categories: tuple[str, ...] | None = None
    m: int = 1000
    k: int = 100
    keep_tail: bool = True
    tag_map: tuple[tuple[str, str], ...] | None = None
    clean_markup: bool = False

    def terms_key(self) -> str:
        """Names the stages that these settings change; empty for the usual ones. Model sizes are in the model's own name."""
        chosen = (self.categories and sorted(set(self.categories)), self.keep_tail, self.tag_map and sorted(self.tag_map), self.clean_markup)
        if chosen == (None, True, None, False):
            return ""
        return f"/study-{hashlib.sha1(repr(chosen).encode()).hexdigest()[:12]}"


class Study:
    """Stages of the study over one data folder, stored once and reused.

    Every combination of settings has stages and models of its own; none changes another's. Jobs take a study
    in place of their data folder, and then answer for its settings.
    """

    INPUTS = ["wiki_pages", "wiki_revisions", "stop_words", "pos_lexicon", "lemma_exceptions",
              "suffix_rules", "lemma_dictionary"]

    def __init__(self, spark: SparkSession, data_dir: str, store: str | None = None, settings: Settings = Settings()):
        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        key = _input_signature(spark, data_dir, self.INPUTS)
        self.store = store or f"{checkpoint_root(spark)}/conceptspace/store/{key}{settings.terms_key()}"
        self._cache: dict = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str | Study, **settings) -> "Study":
        """The study of a folder. One that is open is used again unless the folder's tables have changed.

        ``settings`` are those of :class:`Settings`; they change a study that is given in place of a folder.
        """
        chosen = Settings(**settings)
        if isinstance(data_dir, Study):
            chosen = replace(data_dir.settings, **settings)
            if chosen == data_dir.settings:
                return data_dir
            data_dir = data_dir.data_dir
        key = (spark.sparkContext.applicationId, data_dir, _input_signature(spark, data_dir, cls.INPUTS), chosen)
        if key not in _OPEN:
            _OPEN[key] = cls(spark, data_dir, settings=chosen)
        return _OPEN[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def lexicons(self) -> Lexicons:
        if "lexicons" not in self._cache:
            self._cache["lexicons"] = Lexicons.read(self.spark, self.data_dir)
        return self._cache["lexicons"]

    def corpus(self) -> DataFrame:
        """(doc_id, page_id, category, title, rev_id, body, text)."""
        if "corpus" not in self._cache and self.settings.clean_markup:
            raw = Study.open(self.spark, self, clean_markup=False).corpus()
            self._cache["corpus"] = raw.withColumn("text", compose_text(wiki_plain_text(F.col("body")), F.col("title")))
        if "corpus" not in self._cache:
            built = build_corpus(self.table("wiki_pages"), self.table("wiki_revisions"), self.settings.categories)
            self._cache["corpus"] = write_once(built, f"{self.store}/corpus")
        return self._cache["corpus"]

    def normalized(self) -> DataFrame:
        """(doc_id, category, terms)."""
        if "normalized" not in self._cache:
            norm = normalize_documents(spread(self.corpus().select("doc_id", "category", "text")), self.lexicons(),
                                       **self.term_rules())
            self._cache["normalized"] = write_once(norm, f"{self.store}/normalized")
        return self._cache["normalized"]

    def term_rules(self) -> dict:
        """How texts become terms, as arguments of ``normalize_documents``."""
        tag_map = self.settings.tag_map
        return {"keep_tail": self.settings.keep_tail, "tag_map": None if tag_map is None else dict(tag_map)}

    def n_docs(self) -> int:
        if "n_docs" not in self._cache:
            self._cache["n_docs"] = self.corpus().count()
        return self._cache["n_docs"]

    def counts(self) -> DataFrame:
        if "counts" not in self._cache:
            self._cache["counts"] = term_counts(self.normalized()).persist()
        return self._cache["counts"]

    def model(self, m: int | None = None, k: int | None = None, method: str = "exact") -> ConceptModel:
        """The saved model, fitted on first use; its size is that of the settings unless given."""
        m, k = m or self.settings.m, k or self.settings.k
        key = ("model", m, k, method)
        if key not in self._cache:
            path = f"{self.store}/model-{method}-m{m}-k{k}"
            if path_exists(self.spark, path):
                model = ConceptModel.load(self.spark, path)
            else:
                fitted = ConceptModel.fit(self.counts(), self.corpus().select("doc_id"), self.n_docs(),
                                          m=m, k=k, method=method)
                try:
                    model = fitted.save(path)
                except FileExistsError:
                    model = ConceptModel.load(self.spark, path)
                fitted.release()
            self._cache[key] = model
        return self._cache[key]

    def titled_doc_vectors(self, model: ConceptModel, c: int | None = None) -> DataFrame:
        """(doc_id, title, category, vector)."""
        return model.doc_vectors(c).join(self.corpus().select("doc_id", "title", "category"), "doc_id")

    def find_doc(self, page_id: int, category: str) -> int:
        row = (self.corpus().where((F.col("page_id") == page_id) & (F.col("category") == category))
               .select("doc_id").first())
        if row is None:
            raise KeyError(f"no corpus document for page {page_id} in category {category!r}")
        return int(row["doc_id"])
