"""Preparing a text corpus for language-model training.

Each module holds one operator as DataFrame functions and, below it, the job
that runs it over a folder of tables:

* ``url_reputation``  -- allow or block pages by rules and host reputation
* ``line_quality``    -- document quality from labelled lines
* ``line_dedup``      -- drop lines that repeat across documents, reversibly
* ``jaccard_join``    -- link documents that share most word shingles
* ``decontaminate``   -- find benchmark passages in documents
* ``source_mix``      -- mix sources to target weights over training time
* ``personal_data``   -- find personal data
* ``chat_format``     -- render conversations with a loss mask
* ``web_archive``     -- write and read WARC files, ordered capture index
* ``vector_join``     -- link vectors by cosine
* ``conversation_trie`` -- which conversations begin with the same turns
* ``source_divergence`` -- how the words of a source differ from the others
* ``packing``         -- pack tokenised documents into sequences of one length

``components`` and ``batches`` are shared helpers.
"""
