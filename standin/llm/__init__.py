"""Operators that prepare a text corpus for training language models.

Most take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each operates on full documents or
vectors, and its docstring describes how nulls, empty values, duplicates and ties are handled.

====================  ==============================================================
Module                Operators
====================  ==============================================================
``compression``       ``apply_quality_rules``
``quality_model``     ``fit_quality``, ``score_quality``
``toxicity``          ``fit_toxicity``, ``score_toxicity``, ``drop_toxic``
``near_duplicates``   ``near_duplicate_groups``, ``drop_near_duplicates``
``repeats``           ``remove_repeats``
``decontamination``   ``find_contamination``, ``drop_contaminated``
``licenses``          ``scan_licenses``
``secret_scans``      ``find_secrets``, ``redact_secrets``, ``build_trigram_postings``
``token_counts``      ``count_tokens``
``token_pieces``      ``token_pieces``
``packing``           ``pack_pieces``, ``assemble_sequences``
``mixing``            ``plan_mix``, ``mix_sources``
``divergence``        ``audit_sources``, ``CorpusTermCounts``
``whitening``         ``fit_whitening``, ``whiten``
====================  ==============================================================

``jobs`` runs each operator on a corpus directory. The remaining modules are supporting code.
"""
