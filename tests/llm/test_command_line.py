import pytest

import corpus_pipeline
from tillwise.llm.__main__ import main


def test_missing_pseudonym_key_exits_without_writing_output(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="pseudonyms.secret"):
        main(
            [
                "pseudonymized_texts",
                "--data",
                small_dir,
                "--result",
                f"{tmp_path}/texts",
            ]
        )
    with pytest.raises(SystemExit, match="pseudonyms.secret"):
        corpus_pipeline.main([small_dir, f"{tmp_path}/packed"])
    assert not any(tmp_path.iterdir())
